"""Test document statistics against a reference implementation, and test the boosted tree model."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from wearily.llm import queries
from wearily.llm.boosting import fit_boosted_trees, logistic
from wearily.llm.quality import fit_quality_model, evaluate_quality, filter_by_quality
from wearily.llm.tables import read_corpus_table
from wearily.llm.text_statistics import text_statistics

LABELS_SCHEMA = "doc_id bigint, quality int"
FRAGMENTS = ["a ", "a ", "a ", "é#\n", "\r", "\n", "\x85"]


def reference_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def assert_counts_match_reference(row, text):
    expected = reference_counts(text)
    assert {name: row[name] for name in expected} == expected
    base_failed = (
        expected["n_words"] < 20
        or 100 * expected["n_repeat_words"] > 30 * expected["n_words"]
    )
    assert row["base_failed"] == base_failed
    assert not (base_failed and row["kept"])


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40)))
def test_counts_do_not_leak_between_adjacent_texts(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    counts = text_statistics(pa.array(["skipped", *texts]).slice(1))
    for i, text in enumerate(texts):
        assert {
            name: counts[name][i] for name in reference_counts(text)
        } == reference_counts(text)


def test_sample_counts_match_reference(spark, data_dir):
    texts = load_sample_texts(spark, data_dir)
    rows = collect_dicts(queries.document_quality(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert_counts_match_reference(row, texts[row["doc_id"]])


def test_held_out_accuracy_exceeds_threshold(spark, data_dir):
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where("doc_id % 2 = 0"))
    predictions_df = evaluate_quality(docs, model).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    assert (
        np.mean(
            [
                predicted == label
                for predicted, label in collect_sorted_tuples(
                    predictions_df, "kept", "quality"
                )
            ]
        )
        > 0.96
    )


def test_handles_edge_case_rows_without_usable_labels(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 19),
        generate_text(2, 20),
        generate_text(3, 300_000),
    ]
    extra_rows = [(9, texts[9]), (None, texts[9])]
    docs = with_conflicting_columns(
        documents(spark, texts, extra_rows), "kept", "verdict"
    )
    model = fit_quality_model(
        docs, make_df(spark, [(None, 1), (0, None), (99, 0)], LABELS_SCHEMA)
    )
    rows = collect_dicts(evaluate_quality(docs, model))
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert_counts_match_reference(
            row, texts[9 if row["doc_id"] is None else row["doc_id"]]
        )
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(None,), (9,), (9,), (10,)]
    assert evaluate_quality(docs.limit(0), model).count() == 0


def test_fit_caps_sample_size_and_is_independent_of_partitioning(spark):
    docs = documents(
        spark,
        [generate_text(i) if i % 2 else generate_text(i).upper() for i in range(60)],
    )
    labels = make_df(spark, [(i, i % 2) for i in range(60)] * 2, LABELS_SCHEMA)
    single_partition_model, multi_partition_model = (
        fit_quality_model(docs.repartition(n), labels, 21) for n in (1, 7)
    )
    assert np.array_equal(single_partition_model.value, multi_partition_model.value)
    assert round(23 * logistic(single_partition_model.prior), 6).is_integer()


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (
        np.sin(9 * features).sum(axis=1) + features[:, 0] - features[:, 1] > 0.5
    ).astype(int)
    model = fit_boosted_trees(features, labels, np.array([1, -1, 0]))

    def get_probability_deltas(feature_index):
        grid = np.repeat(rng.random((50, 3)), 101, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 101), 50)
        return np.diff(model.probability(grid).reshape(50, 101))

    assert (
        get_probability_deltas(0).min()
        >= -1e-12
        < 0.01
        < get_probability_deltas(0).max()
    )
    assert (
        get_probability_deltas(1).min()
        < -0.01
        < get_probability_deltas(1).max()
        <= 1e-12
    )
    assert (
        get_probability_deltas(2).min() < -0.01 < 0.01 < get_probability_deltas(2).max()
    )


def test_vectorised_scores_match_per_tree_traversal():
    features = np.random.default_rng(1).random((200, 2))
    model = fit_boosted_trees(
        features, (features[:, 0] > features[:, 1]).astype(int), np.array([0, 0])
    )

    def get_leaf_value(node, row):
        while model.left[node] != node:
            goes_left = row[model.feature[node]] <= model.threshold[node]
            node = (model.left if goes_left else model.right)[node]
        return model.value[node]

    margins = [
        model.prior + sum(get_leaf_value(root, row) for root in model.roots)
        for row in features
    ]
    assert np.allclose(model.probability(features), logistic(np.array(margins)))
