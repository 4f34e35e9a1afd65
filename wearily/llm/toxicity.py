"""Toxicity scoring with a linear model over character n-grams, scaled by naive Bayes ratios."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearily.llm.arrow_texts import map_chunks, iter_chunks, parent_indices
from wearily.llm.boosting import logistic
from wearily.llm.char_ngrams import (
    HASH_BITS,
    NGRAM_CHUNK_BYTES,
    count_ngrams,
    min_hashes,
)
from wearily.llm.examples import sample_labelled_documents
from wearily.llm.tables import stored, clean_text

# An n-gram is selected as a feature if its G statistic is significant at the 0.1% level and it is
# at least e times as frequent in one class as in the other.
MIN_G_STATISTIC = 10.83
MIN_LOG_RATIO = 1.0
# Additive smoothing for each n-gram, split between the classes in proportion to their size.
PSEUDO_COUNTS = 2.0
# Counts are normalized per 1,000 characters, adding 200 to each length to smooth short texts.
RATE_CHARS, PRIOR_CHARS = 1000, 200

# Log-scaled counts are summed in fixed point (units of 1/16) so that sums are order-independent.
_COUNT_UNITS = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model parameters: selected n-gram hashes, log-count ratios, weights and bias."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    docs: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 40_000,
    max_features: int = 4096,
    l2: float = 30.0,
) -> ToxicityModel:
    """Fit the model to ``labels_df.toxic`` on at most ``max_examples`` documents.

    Exact and near duplicates count once; otherwise their ordinary n-grams would look predictive.
    The executors count each n-gram per class, scaling k occurrences in a text to 1 + ln k. The
    ``max_features`` most discriminative n-grams are scaled by their log-count ratio, and a
    class-balanced logistic regression is fitted to the sparse feature vectors. See
    :func:`sample_labelled_documents` for label edge cases. If only one class is present, the model
    always predicts it. With no labels, it predicts every text as non-toxic.
    """
    examples_df = _deduplicate_examples(
        sample_labelled_documents(docs, labels_df, "toxic", max_examples)
    )
    ngrams, ratios = _select_discriminative_ngrams(examples_df, max_features)

    @F.arrow_udf("array<struct<feature: int, value: float>>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_index = _build_feature_index(ngrams)
        for texts in batches:
            yield map_chunks(
                lambda chunk: _sparse_rows(chunk, feature_index),
                texts,
                NGRAM_CHUNK_BYTES,
            )

    table = examples_df.select(
        "signature", "label", extract_features("text").alias("cells")
    ).toArrow()
    table = table.sort_by([("signature", "ascending"), ("label", "ascending")])
    sparse_vectors = table["cells"].combine_chunks()
    features, values = (
        field.to_numpy() for field in sparse_vectors.flatten().flatten()
    )
    weights, bias = _fit_logistic(
        parent_indices(pc.list_value_length(sparse_vectors).to_numpy()),
        features,
        values * ratios[features],
        table["label"].to_numpy(),
        len(ngrams),
        l2,
    )
    return ToxicityModel(ngrams, ratios, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that ``text`` is toxic. Requires no shuffle.

    The score depends only on the text. Null and empty texts are scored from the bias alone, and
    long texts are not truncated. Duplicate rows are each scored, and empty input returns an empty
    result. Other columns are preserved, but an existing ``score`` column is overwritten.
    """
    scaled_weights = model.weights * model.ratios

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_index = _build_feature_index(model.ngrams)

        def score_chunk(texts: pa.Array) -> pa.Array:
            rows, features, values = _feature_values(texts, feature_index)
            margin = (
                np.bincount(rows, values * scaled_weights[features], len(texts))
                + model.bias
            )
            return pa.array(logistic(margin))

        for texts in batches:
            yield map_chunks(score_chunk, texts, NGRAM_CHUNK_BYTES)

    return docs.withColumn("score", score(clean_text()))


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    @F.arrow_udf("bigint")
    def compute_signature(texts: pa.Array) -> pa.Array:
        return map_chunks(min_hashes, texts, NGRAM_CHUNK_BYTES)

    groups = sample_df.withColumn("signature", compute_signature("text")).groupBy(
        "signature", "label"
    )
    return stored(groups.agg(F.min("text").alias("text")), "toxicity-examples")


def _select_discriminative_ngrams(
    examples_df: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams that best separate the classes, with their log-count ratios."""
    partial_counts_df = examples_df.mapInArrow(
        _count_ngrams_by_class, "ngram int, clean bigint, toxic bigint"
    )
    sum_exprs = [
        (F.sum(name) / _COUNT_UNITS).alias(name) for name in ("clean", "toxic")
    ]
    counts_df = stored(
        partial_counts_df.groupBy("ngram").agg(*sum_exprs), "ngram-counts"
    )
    clean_total, toxic_total = counts_df.agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean_total or not toxic_total:
        return np.zeros(0, np.int32), np.zeros(0)
    toxic_fraction = toxic_total / (clean_total + toxic_total)
    class_fractions = {"clean": 1 - toxic_fraction, "toxic": toxic_fraction}

    def compute_log_rate(class_name: str) -> Column:
        return F.log(F.col(class_name) / class_fractions[class_name] + PSEUDO_COUNTS)

    def compute_g_test_term(class_name: str) -> Column:
        expected = (F.col("clean") + F.col("toxic")) * class_fractions[class_name]
        return (
            2 * F.col(class_name) * F.log(F.greatest(class_name, F.lit(1)) / expected)
        )

    scored_df = counts_df.select(
        "ngram",
        (compute_log_rate("toxic") - compute_log_rate("clean")).alias("ratio"),
        (compute_g_test_term("toxic") + compute_g_test_term("clean")).alias("evidence"),
    )
    significant_df = scored_df.where(F.col("evidence") >= MIN_G_STATISTIC)
    discriminative_df = significant_df.where(F.abs("ratio") >= MIN_LOG_RATIO)
    top_ngrams = (
        discriminative_df.orderBy(F.desc("evidence"), "ngram")
        .limit(max_features)
        .toArrow()
    )
    return top_ngrams["ngram"].to_numpy(), top_ngrams["ratio"].to_numpy()


def _count_ngrams_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the log-scaled counts of each n-gram per class within a partition."""
    counts = np.zeros(2 << HASH_BITS, np.int64)
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for chunk in iter_chunks(texts, NGRAM_CHUNK_BYTES):
                _, ngrams, raw_counts = count_ngrams(chunk)
                scaled_counts = np.rint(_COUNT_UNITS * (1 + np.log(raw_counts))).astype(
                    np.int64
                )
                np.add.at(counts, ngrams + (label << HASH_BITS), scaled_counts)
    clean, toxic = counts.reshape(2, -1)
    seen = np.flatnonzero(clean | toxic).astype(np.int32)
    yield pa.record_batch({"ngram": seen, "clean": clean[seen], "toxic": toxic[seen]})


def _build_feature_index(ngrams: np.ndarray) -> np.ndarray:
    """Build a lookup array from n-gram hash to feature index, with -1 for unselected hashes."""
    feature_index = np.full(1 << HASH_BITS, -1, np.min_scalar_type(-len(ngrams) - 1))
    feature_index[ngrams] = np.arange(len(ngrams))
    return feature_index


def _feature_values(
    texts: pa.Array, feature_index: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row, feature index and log-scaled frequency of each feature found in a text."""
    rows, features, counts = count_ngrams(texts, feature_index)
    lengths = pc.utf8_length(texts).to_numpy()
    return rows, features, np.log1p(counts * RATE_CHARS / (lengths[rows] + PRIOR_CHARS))


def _sparse_rows(texts: pa.Array, feature_index: np.ndarray) -> pa.Array:
    rows, features, values = _feature_values(texts, feature_index)
    entries = pa.StructArray.from_arrays(
        [features.astype(np.int32), values.astype(np.float32)], ["feature", "value"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(texts) + 1)), entries
    )


def _fit_logistic(
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    l2: float,
) -> tuple[np.ndarray, float]:
    """Fit a class-balanced logistic regression by truncated Newton; return its weights and bias."""
    num_toxic = int(labels.sum())
    num_rows = len(labels)
    if not num_features or num_toxic in (0, num_rows):
        return np.zeros(num_features), float(
            np.log((num_toxic + 0.5) / (num_rows - num_toxic + 1))
        )
    sample_weights = np.where(
        labels == 1, num_rows / (2 * num_toxic), num_rows / (2 * (num_rows - num_toxic))
    )
    penalty = np.append(np.full(num_features, l2), l2 / 1000)

    def compute_margins(coefficients: np.ndarray) -> np.ndarray:
        return (
            np.bincount(rows, values * coefficients[features], num_rows)
            + coefficients[-1]
        )

    def sum_by_feature(row_weights: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(features, values * row_weights[rows], num_features),
            row_weights.sum(),
        )

    def compute_loss(coefficients: np.ndarray) -> float:
        log_loss = np.logaddexp(0.0, (1 - 2 * labels) * compute_margins(coefficients))
        return sample_weights @ log_loss + penalty @ coefficients**2 / 2

    def solve_newton_step(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        step = np.zeros(num_features + 1)
        residual = gradient
        direction = gradient
        for _ in range(50):
            hessian_product = (
                sum_by_feature(curvature * compute_margins(direction))
                + penalty * direction
            )
            residual_norm_sq = residual @ residual
            step_size = residual_norm_sq / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            if residual @ residual < 1e-4 * (gradient @ gradient):
                break
            direction = residual + (residual @ residual) / residual_norm_sq * direction
        return step

    params = np.zeros(num_features + 1)
    for _ in range(30):
        predicted = logistic(compute_margins(params))
        gradient = (
            sum_by_feature(sample_weights * (predicted - labels)) + penalty * params
        )
        if np.linalg.norm(gradient) < 1e-3:
            break
        step = solve_newton_step(gradient, sample_weights * predicted * (1 - predicted))
        params = min(
            (params - step / 4**exponent for exponent in range(3)), key=compute_loss
        )
    return params[:-1], float(params[-1])
