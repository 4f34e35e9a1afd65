"""Builders for small test corpora. All texts are synthetic."""

import random

from tests.helpers import collect_sorted_tuples
from wearily.frames import create_small_df
from wearily.llm.tables import read_corpus_table

SYLLABLES = ("ka", "lo", "mi", "ter", "an", "su", "é", "the", "ro", "ün", "sh", "de")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS\n",
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ e\u0301 \u0301x 😀😀 中文字符 \ufeff\u00a0\u2003\x1c\x85\x00 it's I'LL 12345",
    "x" * 30_000,
    "again " * 5_000,
]


def generate_text(seed, n_words=80):
    """Generate a single line of sentences made of random pseudo-words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words).capitalize()


def make_df(spark, rows, schema, n_partitions=3):
    """Build a DataFrame from tuples and repartition it into ``n_partitions`` partitions."""
    columns = spark.createDataFrame([], schema).columns
    records = [dict(zip(columns, row)) for row in rows]
    return create_small_df(spark, records, schema).repartition(n_partitions)


def documents(spark, texts, extra_rows=()):
    """Build a DataFrame of ``texts`` with ids from 0, plus ``extra_rows`` of (doc_id, text)."""
    return make_df(
        spark, [*enumerate(texts), *extra_rows], "doc_id bigint, text string"
    )


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def load_sample_texts(spark, data_dir):
    """Return the sample dataset's texts keyed by ``doc_id``."""
    return dict(
        collect_sorted_tuples(
            read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )


def write_data_dir(path, **tables):
    """Write each DataFrame as a Parquet table under ``path`` and return the directory."""
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)
