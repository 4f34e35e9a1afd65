"""Tokenize and split JSON that may be well-formed but exceeds Spark's parser limits.

The parser rejects a whole document for one number of over 1,000 digits, one key of over 50,000
characters, one string of over 20 million, 1,000 levels of nesting or 128 MiB in total. This module
splits the text at brackets and commas and only passes the parser slices within those limits.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearily.functions.arrays import bind, prefix_scan
from wearily.functions.columns import named_struct
from wearily.functions.json_text import PARSER_DEPTH, is_json_array, parse_document

# Nesting levels per slice, leaving room for a wrapper around it and small objects inside it.
_SLICE_DEPTH = PARSER_DEPTH - 3
# The parser accepts any token up to this length.
_SAFE_CHARS = 1000
# Well-formed JSON can't contain this character, so it is safe to use as a delimiter.
_SPLIT_MARKER = "\x01"

_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_UNQUOTED_LITERAL = rf"(?:{_NUMBER}|true|false|null)(?=\s*+(?:[,\]}}]|\z))"
_ONLY_TOKENS = rf"\A(?:[ \t\r\n\[\]{{}},:]++|{_STRING}|{_UNQUOTED_LITERAL})++\z"
# Samples make up most of a message, so each is matched as a single token.
_SMALL_OBJECT = r'\{(?:"[^"\\]{0,99}+"|[^"\[\]{}]){0,999}+\}'
_TOKEN = rf"{_SMALL_OBJECT}|{_STRING}:?|{_UNQUOTED_LITERAL}|."
_UP_TO_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})'


def take_apart(text: Column) -> Column:
    """Split a JSON array into elements; return an empty array for other JSON, null if malformed.

    Each element has its minified ``text`` and a ``readable`` version, which replaces values the
    parser rejects with placeholders of the same type: the nearest double, a string or key prefix
    followed by its hash, or an empty container at the maximum depth. ``quoted`` is the readable
    version with every number as a string of its original digits.
    """

    def extract_elements(pieces: Column) -> Column:
        versions = F.arrays_zip(
            _element_texts(pieces, lambda piece: piece["text"]).alias("text"),
            _element_texts(pieces, _render_shallow).alias("readable"),
            _element_texts(pieces, _render_shallow_with_quoted_numbers).alias("quoted"),
        )
        elements = F.when(is_json_array(text), versions).otherwise(F.array())
        return F.when(_is_single_value(pieces), elements)

    return _apply_to_tokens(text, extract_elements)


def is_well_formed(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value, of any size and depth."""
    return parse_document(text).isNotNull() | _apply_to_tokens(
        text, _is_single_value
    ).eqNullSafe(True)


def array_length(text: Column) -> Column:
    """Return the element count if well-formed JSON text is an array, else null."""

    def count_elements(pieces: Column) -> Column:
        return F.array_size(F.filter(pieces, _is_element_separator)) + 1

    length = F.coalesce(
        F.json_array_length(text), _apply_to_tokens(text, count_elements)
    )
    return F.when(is_json_array(text), length)


def _apply_to_tokens(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the tokenized text; return null if it contains any invalid JSON token."""
    return F.when(
        F.is_valid_utf8(text) & text.rlike(_ONLY_TOKENS), bind(_tokenize(text), func)
    )


def _tokenize(text: Column) -> Column:
    """Return the tokens with their nesting ``depth``. Brackets have the depth of their contents.

    The outermost container is ``layer`` 0. A container that ``starts`` a new layer is a slice.
    """

    def depth_delta(token: Column) -> Column:
        return token.isin("[", "{").cast("int") - token.isin("]", "}").cast("int")

    def annotate_token(token: Column, open_after: Column) -> Column:
        depth = open_after - F.least(depth_delta(token), F.lit(0))
        return named_struct(
            text=token,
            short=F.when(
                F.length(token) > _SAFE_CHARS, _replace_oversized_token(token)
            ).otherwise(token),
            depth=depth,
            layer=F.floor((depth - 2) / _SLICE_DEPTH) + 1,
            starts=(depth_delta(token) > 0) & (open_after % _SLICE_DEPTH == 2),
            open_after=open_after,
        )

    minified = F.regexp_replace(text, rf"({_STRING})|\s++", "$1")
    return bind(
        F.regexp_extract_all(minified, F.lit(_TOKEN), 0),
        lambda tokens: F.zip_with(
            tokens, prefix_scan(F.transform(tokens, depth_delta), add), annotate_token
        ),
    )


def _replace_oversized_token(token: Column) -> Column:
    is_key = token.endswith(":")
    standalone_json = F.when(
        is_key, F.concat(F.lit("{"), token, F.lit("0}"))
    ).otherwise(token)
    prefix = F.regexp_extract(token, r'\A"(?:[^\\]|\\u....|\\.){99}', 0)
    string = F.concat(prefix, F.sha2(token, 256), F.when(is_key, '":').otherwise('"'))
    number = F.replace(
        token.try_cast("double").cast("string"), F.lit("Infinity"), F.lit("1e999")
    )
    placeholder = F.when(token.startswith('"'), string).otherwise(number)
    return F.coalesce(
        F.when(F.try_parse_json(standalone_json).isNull(), placeholder), token
    )


def _empty_container(piece: Column) -> Column:
    return F.when(piece["text"].startswith("["), "[]").otherwise("{}")


def _is_single_value(pieces: Column) -> Column:
    """Check that every slice is one JSON value, with nested slices replaced by empty containers."""

    def assign_to_layers(piece: Column, position: Column) -> Column:
        def make_entry(layer: Column, text: Column) -> Column:
            return named_struct(layer=layer, position=position, text=text)

        placeholder = make_entry(piece["layer"] - 1, _empty_container(piece))
        slice_start = make_entry(
            piece["layer"], F.concat(F.lit(_SPLIT_MARKER), piece["short"])
        )
        continuation = make_entry(piece["layer"], piece["short"])
        return F.when(piece["starts"], F.array(placeholder, slice_start)).otherwise(
            F.array(continuation)
        )

    def is_valid_slice(text: Column) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(1)

    by_layer = F.sort_array(F.flatten(F.transform(pieces, assign_to_layers)))
    open_counts = pieces["open_after"]
    is_balanced = (F.array_min(open_counts) >= 0) & (
        F.try_element_at(open_counts, F.lit(-1)) == 0
    )
    return is_balanced & F.forall(
        F.split(F.array_join(by_layer["text"], ""), _SPLIT_MARKER), is_valid_slice
    )


def _is_element_separator(piece: Column) -> Column:
    return (piece["depth"] == 1) & (piece["text"] == ",")


def _element_texts(pieces: Column, render: Callable[[Column], Column]) -> Column:
    def render_token(piece: Column) -> Column:
        return F.when(_is_element_separator(piece), _SPLIT_MARKER).otherwise(
            render(piece)
        )

    inner_tokens = F.slice(pieces, 2, F.array_size(pieces) - 2)
    return F.array_remove(
        F.split(
            F.array_join(F.transform(inner_tokens, render_token), ""), _SPLIT_MARKER
        ),
        "",
    )


def _render_shallow(piece: Column) -> Column:
    at_depth_limit = (piece["layer"] == 2) & piece["starts"]
    return F.when(piece["layer"] < 2, piece["short"]).when(
        at_depth_limit, _empty_container(piece)
    )


def _render_shallow_with_quoted_numbers(piece: Column) -> Column:
    is_number = (piece["layer"] < 2) & piece["text"].rlike(r"\A[0-9-]")
    rendered = F.when(is_number, piece["text"]).otherwise(_render_shallow(piece))
    return F.regexp_replace(rendered, _UP_TO_NUMBER, '$1"$2"')
