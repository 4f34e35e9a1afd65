"""Queries that run each corpus operator on a full table in ``data_dir`` with production settings.

Large outputs such as token ids are reported as checksums, so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearily.frames import create_small_df
from wearily.llm import (
    bpe,
    line_dedup,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    toxicity,
)
from wearily.llm.pii_kinds import BASE_RECOGNIZERS
from wearily.llm.tables import read_corpus, read_corpus_table, stored
from wearily.llm.token_ids import ID_TYPE, tokenizer_path
from wearily.llm.tokenizing import TextEncoder
from wearily.llm.top_k import top_k_inner_products
from wearily.llm.url_filter import RULE_SCHEMA, classify_urls

URL_RULES = [
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
]
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and quality model."""
    docs = read_corpus(spark, data_dir)
    model = quality.fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return quality.evaluate_quality(docs, model)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate line runs removed, and their line numbers."""
    deduped = line_dedup.dedup_lines(read_corpus(spark, data_dir))
    removed_count = F.size("removed_lines").cast("long").alias("n_removed_lines")
    return deduped.select("doc_id", "text", removed_count, "removed_lines")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(pages, create_small_df(spark, URL_RULES, RULE_SCHEMA))
    return classified.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position and training step, packed to at most 2,048 tokens."""
    docs = read_corpus(spark, data_dir)
    encoder = TextEncoder(
        spark, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), by_word=True
    )
    pieces = packing.pack_documents(docs, encoder, END_OF_DOCUMENT)
    checksummed = pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return packing.balance_steps(checksummed)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% ``held_out`` split."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(
        0
    )
    docs = read_corpus(spark, data_dir)
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, train_labels)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each ``vec_id`` divisible by 20.

    Vector components are quantized in steps of 1/64.
    """

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(64 * value))

    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return top_k_inner_products(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards with contiguous id ranges and roughly equal byte sizes."""
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.zeroifnull(F.crc32(F.col("text").cast("binary"))).alias("text_crc32"),
    )
    # Range partitioning makes an extra pass, so materialize the sizes to avoid rereading the texts.
    return sharding.assign_shards(
        stored(doc_sizes, "sizes"), 24, size=F.col("size")
    ).select(
        *doc_sizes.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and checksums of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.read(tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return bpe.round_trip(read_corpus(spark, data_dir), vocabulary).select(
        "doc_id",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a checksum for the four base kinds."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return pii.find_pii(docs).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group.

    Near duplicates have fingerprints within a Hamming distance of 4.
    """
    docs = read_corpus(spark, data_dir)
    groups = simhash.find_near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
