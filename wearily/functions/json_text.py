"""Strict JSON parsing on top of Spark's variant type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wearily.functions.arrays import bind
from wearily.functions.columns import lookup

# Maximum nesting depth supported by Spark's parser.
PARSER_DEPTH = 1000
# Schema that exposes all keys of a JSON object.
OBJECT_SCHEMA = "map<string, variant>"

_SPACE = r"[ \t\r\n]*+"
# Characters that JSON allows unescaped in strings but that some line readers split on.
_UNICODE_LINE_BREAKS = (
    "\N{NEXT LINE}",
    "\N{LINE SEPARATOR}",
    "\N{PARAGRAPH SEPARATOR}",
)

_SURROGATE = r"u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
# Matches plain text and valid escapes, followed by an escaped lone surrogate.
_UP_TO_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|\\{_SURROGATE_PAIR}|\\(?!{_SURROGATE}).)*+)\\{_SURROGATE}"
)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate object key. By default Spark rejects the document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """Parse ``text`` for ``document_value``; return null unless it is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content, so the text is parsed
    as ``[text, sentinel]``. The sentinel, a hash of the text, is the second element only if there
    is no trailing content. For text beyond the parser's limits, see ``json_pieces.take_apart``.
    """
    sentinel = F.xxhash64(text).cast("string")
    parsed = F.try_parse_json(
        F.concat(
            F.lit("["), _replace_lone_surrogates(text), F.lit(","), sentinel, F.lit("]")
        )
    )
    return F.when(
        F.is_valid_utf8(text),
        bind(
            parsed,
            lambda pair: F.when(
                F.try_variant_get(pair, "$[1]", "string") == sentinel, pair
            ),
        ),
    )


def document_value(document: Column, data_type: str, path: str = "") -> Column:
    """Extract the value at ``path`` as ``data_type``. Parts that can't be cast become null."""
    return F.try_variant_get(document, f"$[0]{path}", data_type)


def element_texts(array_text: Column) -> Column:
    """Return the text of each element of a well-formed JSON array, preserving key order."""
    return F.from_json(_replace_lone_surrogates(array_text), "array<string>")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null or contains only JSON whitespace."""
    return text.isNull() | text.rlike(rf"^{_SPACE}\z")


def is_json_array(text: Column) -> Column:
    """Check whether well-formed JSON text is an array."""
    return text.startswith("[") | text.rlike(rf"^{_SPACE}\[")


def is_present(value: Column) -> Column:
    """Check whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def string_value(value: Column) -> Column:
    """Return a variant's text if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type: object, array, string, number, boolean or null."""
    json_types = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    scalar_type = bind(
        F.schema_of_variant(value), lambda name: lookup(name, json_types)
    )
    # These casts fail on other types and, unlike schema inference, don't traverse the whole value.
    return (
        F.when(value.try_cast("struct<_: boolean>").isNotNull(), "object")
        .when(value.try_cast("array<array<boolean>>").isNotNull(), "array")
        .otherwise(F.coalesce(scalar_type, F.lit("number")))
    )


def on_one_line(text: Column) -> Column:
    """Remove line breaks and indentation from well-formed JSON without changing its value."""
    line = F.regexp_replace(text, rf"[\r\n]{_SPACE}", "")
    for character in _UNICODE_LINE_BREAKS:
        line = F.replace(line, F.lit(character), F.lit(f"\\u{ord(character):04x}"))
    return line


def _replace_lone_surrogates(text: Column) -> Column:
    """Replace each lone surrogate with ``?``, as UTF-8 encoding would.

    Otherwise, two keys that differ only in lone surrogates collide after the parser has already
    deduplicated keys, and reading their object fails the task.
    """
    sanitized = F.regexp_replace(text, _UP_TO_LONE_SURROGATE, "$1?")
    return F.when(text.contains("\\u"), sanitized).otherwise(text)
