"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All but the last preserve the ``documents`` columns. See each stage's operator for how it handles
null ids and texts, duplicate rows, extra columns and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearily.llm import line_dedup, packing, pii, quality, simhash
from wearily.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from wearily.llm.tables import read_corpus, read_corpus_table, stored
from wearily.llm.token_ids import tokenizer_path
from wearily.llm.tokenizing import TextEncoder
from wearily.session import build_session


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the base quality rules and a tree model fit on the labelled data in ``sf_dir``.

    Rows with null or empty text are dropped. Retained rows are unchanged.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    model = quality.fit_quality_model(read_corpus(spark, sf_dir), labels)
    return quality.filter_by_quality(docs, model)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank.

    Documents whose text was already null or blank pass through unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    deduped_df = line_dedup.dedup_lines(nested_df)
    filtered_df = deduped_df.where(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return _refresh_n_chars(
        filtered_df.select("rest.*", "text").to(docs.schema.toNullable())
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 4), keeping the lowest id per group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholder tags. No rows are dropped."""
    return _refresh_n_chars(pii.mask_pii(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized document slices into sequences of up to 2,048 tokens, in balanced steps."""
    encoder = TextEncoder(spark, tokenizer_path(PACKING_TOKENIZER), by_word=True)
    pieces_df = packing.balance_steps(
        packing.pack_documents(docs, encoder, END_OF_DOCUMENT)
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    main()
