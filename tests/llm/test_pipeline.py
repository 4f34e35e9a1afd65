"""Test each pipeline stage on a small corpus with injected defects. Email addresses are synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    write_data_dir,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from wearily.llm.tables import read_corpus_table, stored

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_corpus(spark, texts, extra_rows=()):
    return documents(spark, texts, extra_rows).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_texts = [generate_text(n) for n in range(20)]
    noisy_texts = [generate_text(n).replace(" ", "### ") for n in range(20, 40)]
    edge_cases = {
        40: None,
        41: "",
        42: clean_texts[0],
        43: f"{generate_text(43)}\n{clean_texts[1]}",
        44: generate_text(44, 40_000),
        45: generate_text(44, 40_000) + " edited",
        46: f"{generate_text(46)} a.b@example.org",
    }
    extra_rows = [*edge_cases.items(), (2, clean_texts[2]), (None, generate_text(47))]
    input_df = with_conflicting_columns(
        make_corpus(spark, clean_texts + noisy_texts, extra_rows),
        "removed_lines",
        "rest",
        "spans",
        "ids",
    )
    labels = make_df(spark, [(n, int(n < 20)) for n in range(5, 35)], LABELS_SCHEMA)
    input_dir = write_data_dir(tmp_path, documents=input_df, labels=labels)

    docs = read_corpus_table(spark, input_dir, "documents")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, input_dir), name)
        assert docs.dtypes == input_df.dtypes
        assert docs.where(
            "n_chars != length(text) OR removed_lines != 'clash'"
        ).isEmpty()
        rows_by_stage[name] = collect_sorted_tuples(docs, "doc_id", "text")

    def get_doc_ids(stage_name):
        return [doc_id for doc_id, _ in rows_by_stage[stage_name]]

    assert get_doc_ids("quality_rules") == [
        None,
        0,
        1,
        2,
        *range(2, 20),
        42,
        43,
        44,
        45,
        46,
    ]
    assert get_doc_ids("line_dedup") == [None, 0, 1, 2, *range(2, 20), 43, 44, 45, 46]
    assert get_doc_ids("simhash_near_dedup") == [None, *range(20), 43, 44, 46]
    expected_extra_texts = {
        None: generate_text(47),
        43: generate_text(43),
        44: edge_cases[44],
        46: f"{generate_text(46)} [EMAIL]",
    }
    assert (
        dict(rows_by_stage["pii"])
        == dict(enumerate(clean_texts)) | expected_extra_texts
    )
    segments = collect_dicts(corpus_pipeline.pack_sequences(spark, docs, input_dir))
    assert {segment["doc_id"] for segment in segments} == set(get_doc_ids("pii"))
    token_counts = {segment["doc_id"]: segment["doc_tokens"] for segment in segments}
    assert sum(len(segment["ids"]) for segment in segments) == 4 * sum(
        token_counts.values()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    input_dir = write_data_dir(
        tmp_path,
        documents=make_corpus(spark, []),
        labels=make_df(spark, [], LABELS_SCHEMA),
    )
    assert collect_dicts(corpus_pipeline.run(spark, input_dir)) == []
