"""PII detection and masking using only column expressions, with no shuffles or Python UDFs."""

from collections.abc import Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearily.frames import with_computed
from wearily.functions.arrays import bind, prefix_scan
from wearily.functions.columns import named_struct
from wearily.llm.pii_kinds import NON_PII_CONTEXT_WORDS, RECOGNIZERS, Recognizer
from wearily.llm.tables import clean_text

# Characters of context on each side of a match, and the score adjustment for a context word.
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35

_UTF32_MARK = b"\x00\x00\xfe\xff"


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``spans``, the PII detected in each ``text``, sorted by start and then by recognizer.

    Each span has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind``,
    ``score`` and ``priority`` (the recognizer's index). Candidates are each pattern's leftmost
    non-overlapping matches, and those that fail validation are dropped without rematching. Context
    words between a match and the adjacent matches raise or lower its score, which must reach
    ``threshold`` unless the recognizer is ``certain``. Spans of different kinds may overlap, but a
    span fully contained in an earlier one is kept only if its kind is ``certain``.

    Null and empty texts have no spans, and long texts are not truncated. Rows are processed
    independently, so duplicates are kept, and empty input produces empty output. Other columns are
    preserved, but an existing ``spans`` column is overwritten.
    """
    row = F.col("row").withField("spans", F.col("spans"))
    return (
        _with_spans(docs, recognizers, threshold)
        .select(row.alias("row"))
        .select("row.*")
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag like ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and use the first span's tag. Texts with no spans, including nulls,
    are unchanged. See :func:`find_pii` for detection details.
    """
    masked_text = F.when(
        F.size("spans") > 0, _mask_spans(F.col("text"), F.col("spans"))
    )
    docs_with_spans = _with_spans(docs, recognizers, threshold)
    row = F.col("row").withField("text", F.coalesce(masked_text, "row.text"))
    return with_computed(docs_with_spans, masked=row).select("masked.*")


def _with_spans(
    docs: DataFrame, recognizers: Sequence[Recognizer], threshold: float
) -> DataFrame:
    certain_kinds = [
        recognizer.kind for recognizer in recognizers if recognizer.certain
    ]

    def drop_nested(spans: Column) -> Column:
        def should_keep(span: Column, prev_max_end: Column) -> Column:
            return span.kind.isin(certain_kinds) | (
                span.end > F.zeroifnull(prev_max_end)
            )

        return bind(
            prefix_scan(spans.getField("end"), F.greatest),
            lambda ends: F.filter(
                spans, lambda span, i: should_keep(span, F.get(ends, i - 1))
            ),
        )

    text = F.col("text")
    prefilters = sorted({recognizer.cue for recognizer in recognizers})
    rows = docs.select(F.struct("*").alias("row"), clean_text().alias("text"))
    flagged = with_computed(
        rows, cues=F.array(*(text.rlike(pattern) for pattern in prefilters))
    )
    span_arrays = [
        F.when(
            F.col("cues")[prefilters.index(recognizer.cue)],
            _find_recognizer_spans(text, recognizer, priority, threshold),
        ).otherwise(F.array())
        for priority, recognizer in enumerate(recognizers)
    ]
    return with_computed(
        flagged, spans=bind(F.sort_array(F.concat(*span_arrays)), drop_nested)
    )


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, priority: int, threshold: float
) -> Column:
    """Return one recognizer's spans, deriving offsets from the lengths of matches and gaps."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(end: Column, i: Column) -> Column:
            match = matches[i]
            fields = named_struct(
                start=end - F.length(match),
                priority=F.lit(priority),
                end=end,
                kind=F.lit(recognizer.kind),
                score=_score_match(recognizer, gaps[i], gaps[i + 1]),
            )
            return (
                F.when(recognizer.validator(match), fields)
                if recognizer.validator
                else fields
            )

        deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        cutoff = 0.0 if recognizer.certain else threshold
        return F.filter(
            F.transform(prefix_scan(deltas, add), to_span), lambda s: s.score >= cutoff
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = bind(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return bind(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = F.concat_ws(
        " ", F.right(before, F.lit(CONTEXT_CHARS)), after.substr(1, CONTEXT_CHARS)
    )

    def has_any(words: Sequence[str]) -> Column:
        alternation = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})").cast(
            "int"
        )

    adjustment = CONTEXT_WEIGHT * (
        has_any(recognizer.context) - has_any(NON_PII_CONTEXT_WORDS)
    )
    return F.round(
        F.least(F.greatest(adjustment + recognizer.score, F.lit(0.0)), F.lit(1.0)), 6
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags, slicing fixed-width UTF-32 to avoid scanning to each offset."""

    def build_masked_text(state: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            utf32_bytes = F.substring(state.wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_MARK), utf32_bytes), "UTF-32")

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(state.reach, i - 1))
            tag = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= prev_end, F.concat(slice_text(prev_end, span.start), tag)
            )

        tail = slice_text(F.element_at(state.reach, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_gap_and_tag), ""), tail)

    ends = prefix_scan(spans.getField("end"), F.greatest)
    return bind(
        F.struct(F.encode(text, "UTF-32").alias("wide"), ends.alias("reach")),
        build_masked_text,
    )
