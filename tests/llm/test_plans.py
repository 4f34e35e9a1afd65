"""The physical plans of everything that the corpus queries write and return."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpora import documents, write_data_dir
from tests.test_plans import get_executed_plan
from wearily.llm import queries
from wearily.llm.simhash import drop_near_duplicates


@pytest.fixture(scope="module")
def few_documents(spark, tmp_path_factory):
    docs = documents(spark, ["a\nb\nc", "a\nb\nc", "d"])
    return write_data_dir(tmp_path_factory.mktemp("few"), documents=docs)


@pytest.mark.parametrize(
    "query",
    [queries.deduplicated_lines, queries.byte_shards, queries.personal_data_spans],
    ids=lambda query: query.__name__,
)
def test_no_python_runs_and_working_tables_are_shared(
    spark, few_documents, monkeypatch, query
):
    plans, write = [], DataFrameWriter.parquet

    def noted(writer, path):
        assert path.startswith(spark.conf.get("spark.checkpoint.dir"))
        plans.append(get_executed_plan(writer._df))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    plans.append(get_executed_plan(query(spark, few_documents)))
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize(
    "query", [queries.token_round_trips, queries.personal_data_spans]
)
def test_texts_are_worked_on_once_where_they_are_read(spark, few_documents, query):
    plan = get_executed_plan(query(spark, few_documents))
    assert "Exchange" not in plan
    assert plan.count("FileScan") == 1 and plan.count("EvalPython") <= 1


def test_repeated_rows_are_dropped_before_the_texts_are_shuffled(spark):
    plan = get_executed_plan(drop_near_duplicates(documents(spark, ["a", "b"])))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert plan.count("hashpartitioning") == 2
