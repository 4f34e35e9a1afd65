"""Test character n-grams against reference counts, and the classifier on held-out documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    write_data_dir,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from wearily.llm import queries
from wearily.llm.char_ngrams import NGRAM_SIZES, count_ngrams, min_hashes
from wearily.llm.tables import read_corpus_table
from wearily.llm.toxicity import fit_toxicity_model, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed, suffix="ish"):
    """Generate text containing a fictitious insult."""
    return f"{generate_text(seed, 40)} Zogwump{suffix}, {generate_text(-seed, 40)}"


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAé😀 ,", max_size=20), max_size=6))
def test_ngrams_are_counted_within_each_text(texts):
    row_indices, _, counts = count_ngrams(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        normalised = f" {text.lower().replace(',', ' ')} "
        ngrams = [
            normalised[start : start + n]
            for n in NGRAM_SIZES
            for start in range(len(normalised) - n + 1)
        ]
        expected = Counter(ngram for ngram in ngrams if " " not in ngram[1:-1])
        assert counts[row_indices == i].sum() == expected.total()
        # Allow for a hash collision between two n-grams.
        assert len(expected) - 1 <= (row_indices == i).sum() <= len(expected)


def test_counts_all_ngrams_in_long_text():
    _, expected_hashes, _ = count_ngrams(pa.array(["abcdefghij"]))
    row_indices, hashes, counts = count_ngrams(pa.array(["", "abcdefghij " * 20_000]))
    assert (
        np.array_equal(expected_hashes, hashes)
        and set(counts) == {20_000}
        and set(row_indices) == {1}
    )


def test_near_duplicates_share_minhash_regardless_of_batch_position():
    texts = [
        generate_text(1, 900),
        "",
        generate_text(2, 900),
        generate_text(1, 900) + " more",
        "",
        "a",
        "b",
    ]
    original, empty, unrelated, near_duplicate, empty_duplicate, a, b = min_hashes(
        pa.array(texts)
    ).to_pylist()
    assert (original, empty) == (near_duplicate, empty_duplicate)
    assert len({original, empty, unrelated, a, b}) == 5


def test_held_out_recall_exceeds_thresholds_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores = queries.toxicity_scores(spark, data_dir)
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = collect_sorted_tuples(
        scores.where("held_out").join(labels, "doc_id"), "toxic", "predicted"
    )
    recalls = [
        np.mean([predicted == y for label, predicted in held_out if label == y])
        for y in (0, 1)
    ]
    assert recalls[0] > 0.95 and recalls[1] > 0.7

    flipped_labels = labels.join(scores, "doc_id").selectExpr(
        "doc_id", "toxic ^ int(held_out) AS toxic"
    )
    retrained_scores = queries.toxicity_scores(
        spark, write_data_dir(tmp_path, documents=docs, labels=flipped_labels)
    )
    assert np.allclose(
        collect_sorted_tuples(retrained_scores, "doc_id", "score"),
        collect_sorted_tuples(scores, "doc_id", "score"),
    )


def test_detects_unseen_suffixes_despite_duplicate_training_texts(spark):
    texts = [
        generate_toxic_text(n, "abcde"[n % 5]) if n % 4 == 0 else generate_text(n)
        for n in range(200)
    ]
    texts += [generate_toxic_text(7)] * 200
    labels = make_df(
        spark, [(n, int("Zog" in text)) for n, text in enumerate(texts)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(documents(spark, texts), labels)
    text_with_toxic_tail = generate_text(5, 50_000) + " zogwumps" * 600
    eval_texts = [
        generate_toxic_text(901, "ery"),
        text_with_toxic_tail,
        generate_text(902),
        f"{generate_text(7, 40)} {generate_text(-7, 40)}",
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, eval_texts, [(None, "")]), "score"),
        model,
    )
    scores = dict(collect_sorted_tuples(scored_df, "doc_id", "score"))
    assert [doc_id for doc_id, score in scores.items() if score >= 0.5] == [0, 1]
    assert 0 < scores[None] == scores[4] == scores[5]


@pytest.mark.parametrize(
    "labels, toxic",
    [([], False), ([(0, 0), (1, None)], False), ([(0, 1), (0, 1), (None, 0)], True)],
)
def test_handles_single_class_or_empty_labels(spark, labels, toxic):
    docs = documents(spark, [generate_text(0), None], [(0, generate_text(0))])
    model = fit_toxicity_model(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert [
        row["score"] >= 0.5 for row in collect_dicts(score_toxicity(docs, model))
    ] == [toxic] * 3
    assert collect_dicts(score_toxicity(docs.limit(0), model)) == []
