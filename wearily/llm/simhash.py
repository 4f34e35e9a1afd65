"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearily.llm.components import find_component_roots
from wearily.llm.hamming import find_hamming_edges
from wearily.llm.tables import document_key, key_documents, stored

SHINGLE_SEED = 42
# Maximum number of variants a task sorts at once (about 100 MB of memory).
MAX_VARIANTS = 3_000_000
# Maximum number of hashes that can be summed without overflowing a 16-bit counter.
_VOTE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    The text is ASCII-lowercased and split on ASCII whitespace. Every shingle of ``shingle_words``
    words, including duplicates, is joined with spaces and hashed with XXH64; a shorter text forms
    a single shingle. A bit is set if it is set in more than half of the hashes. Null texts and
    texts with no words return zero.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _simhash(value.as_py() or b"", shingle_words) for value in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_variants: int = MAX_VARIANTS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the smallest ``doc_id`` in the connected component.
    Fingerprints are deduplicated before the search. ``max_variants`` limits memory per task and
    does not affect the result.

    Null and empty texts have fingerprint zero and are matched like any other text. Long texts are
    not truncated. Rows that share an id are each grouped by their own text, and duplicate rows are
    preserved. Rows with a null id still connect other rows; a group with only null ids has a null
    ``component_id``. Empty input returns an empty result. Other columns are ignored.
    """
    members_df = _with_component_roots(
        docs, F.col("doc_id"), shingle_words, max_distance, max_variants
    )
    component_ids_df = members_df.groupBy("root").agg(
        F.min("member").alias("component_id")
    )
    return members_df.join(stored(component_ids_df, "component-ids"), "root").select(
        F.col("member").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_variants: int = MAX_VARIANTS,
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group, with columns unchanged.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and ties between rows that
    share an id are broken by text hash.
    """
    members_df = _with_component_roots(
        docs, document_key(), shingle_words, max_distance, max_variants
    )
    retained_keys_df = (
        members_df.groupBy("root").agg(F.min("member").alias("key")).select("key")
    )
    # Each task deduplicates its rows locally before a single shuffle, which the join reuses.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduped_df = key_documents(docs).withColumn("copy", row_number).where("copy = 1")
    return deduped_df.join(
        stored(retained_keys_df, "keepers").hint("shuffle_hash"), "key"
    ).select("row.*")


def _with_component_roots(
    docs: DataFrame,
    member: Column,
    shingle_words: int,
    max_distance: int,
    max_variants: int,
) -> DataFrame:
    """Return ``member``, ``fingerprint`` and ``root`` (the group's minimum fingerprint) per row."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be positive and max_distance must not be negative"
        )
    fingerprints_df = docs.select(
        member.alias("member"),
        fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
    )
    members_df = stored(fingerprints_df, "fingerprints")
    distinct_df = stored(
        members_df.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    roots_df = find_component_roots(
        find_hamming_edges(distinct_df, max_distance, max_variants)
    )
    joined_df = members_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
