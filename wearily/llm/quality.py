"""Document quality filtering with heuristic base rules and boosted trees over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearily.llm.arrow_texts import map_chunks
from wearily.llm.boosting import BoostedTrees, BoostingOptions, fit_boosted_trees
from wearily.llm.examples import sample_labelled_documents
from wearily.llm.tables import clean_text
from wearily.llm.text_statistics import text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Model features as (numerator, denominator, monotonic constraint). The constraints ensure that more
# symbols, repetition, capitals or exclamation marks never raise the quality score.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_breaks", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_distinct_words", "n_words", 1),
    ("n_short_words", "n_words", 0),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_stops", "n_words", 0),
    ("n_breaks", "n_words", 0),
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    options: BoostingOptions = BoostingOptions(),
) -> BoostedTrees:
    """Fit boosted trees to ``labels.quality`` (1 is good) on at most ``max_examples`` documents.

    Features are computed on the executors, so only a dozen values per example are collected to the
    driver. See :func:`sample_labelled_documents` for label edge cases. With no labelled examples,
    filtering falls back to the base rules alone.
    """

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return map_chunks(_feature_lists, texts)

    sample = sample_labelled_documents(docs, labels, "quality", max_examples)
    examples = sample.select(
        "doc_id", "label", featurize("text").alias("features")
    ).toArrow()
    examples = examples.sort_by("doc_id")
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    constraints = np.array([constraint for _, _, constraint in FEATURES])
    return fit_boosted_trees(
        features, examples["label"].to_numpy(), constraints, options
    )


def evaluate_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, five text statistics and the quality results for each row of ``docs``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    counts the characters ``#*$%&|<>``, ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in 8-grams that repeat within the text.
    ``base_failed`` flags documents with fewer than 20 words or over 30% repeated words. ``kept`` is
    true if the document passes the base rules and its ``quality_score`` is at least ``threshold``.

    Null texts are treated as empty and fail, and long texts are not truncated. Null ids and
    duplicate rows are evaluated normally, empty input produces empty output, and other columns are
    ignored. No shuffle is required.
    """
    return docs.select(
        "doc_id", _quality_verdict(model, threshold).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, with columns unchanged."""
    return docs.where(_quality_verdict(model, threshold)["kept"])


def _quality_verdict(model: BoostedTrees, threshold: float) -> Column:
    def evaluate_chunk(texts: pa.Array) -> pa.Array:
        counts = text_statistics(texts)
        base_failed = (counts["n_words"] < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
        )
        score = model.probability(_feature_matrix(counts))
        fields = {name: counts[name] for name in REPORTED_COUNTS} | {
            "base_failed": base_failed,
            "kept": ~base_failed & (score >= threshold),
            "quality_score": score,
        }
        return pa.record_batch(fields).to_struct_array()

    count_fields = ", ".join(f"{name} bigint" for name in REPORTED_COUNTS)

    @F.arrow_udf(
        f"{count_fields}, base_failed boolean, kept boolean, quality_score double"
    )
    def evaluate_texts(texts: pa.Array) -> pa.Array:
        return map_chunks(evaluate_chunk, texts)

    return evaluate_texts(clean_text())


def _feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[num] / (np.maximum(counts[denom], 1) if denom else 1)
            for num, denom, _ in FEATURES
        ]
    )


def _feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array(
        list(_feature_matrix(text_statistics(texts))), pa.list_(pa.float64())
    )
