"""Byte-level BPE with perfect-hash lookup of whole pre-tokens and heap-based merging on a miss."""

import base64
import struct
from collections.abc import Callable, Iterator, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearily.llm.arrow_texts import map_chunks, iter_chunks, get_bytes_and_offsets
from wearily.llm.perfect_hash import PerfectHash
from wearily.llm.pre_tokens import PreTokenizer
from wearily.llm.tables import clean_text
from wearily.llm.token_ids import (
    ID_TYPE,
    encode_by_piece,
    concat_pieces,
    recall,
    create_worker_cache,
)

# Contractions, then runs of letters, digits or symbols (optional leading space), then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """Tokens and their ranks, which are also their ids. Every single byte must be a token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 2)], pa.binary()
        )
        self._hash = PerfectHash(list(ranks))
        self._rank_at_slot = np.zeros(len(ranks), ID_TYPE)
        self._rank_at_slot[self._hash.slots(list(ranks))] = list(ranks.values())

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            fields = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in fields})

    def encode(self, pre_tokens: pa.Array, cache: dict) -> pa.Array:
        """Encode distinct pre-tokens as packed token ids."""
        pieces = pre_tokens.cast(pa.binary())
        candidate_ids = self._rank_at_slot[
            self._hash.slots(pieces.to_numpy(zero_copy_only=False))
        ]
        is_miss = pc.not_equal(self.tokens.take(candidate_ids), pieces)
        merged_ids = recall(
            cache,
            pieces.filter(is_miss).to_numpy(zero_copy_only=False).tolist(),
            lambda uncached: map(self.merge, uncached),
        )
        packed_ids = pa.Array.from_buffers(
            pa.binary(ID_TYPE.itemsize),
            len(candidate_ids),
            [None, pa.py_buffer(candidate_ids)],
        )
        return pc.replace_with_mask(packed_ids.cast(pa.binary()), is_miss, merged_ids)

    def merge(self, piece: bytes) -> bytes:
        """Apply BPE merges, lowest rank first and leftmost on ties, and return the packed ids.

        Tokens form a doubly linked list indexed by start offset, so a piece of n bytes takes
        O(n log n) steps. Heap entries made stale by an earlier merge are skipped when popped.
        """
        get_rank, size = self.ranks.get, len(piece)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_pos[start]
            if middle is None or next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, None, start
            if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
                heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[end]))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_pos[start]]))
            start = next_pos[start]
        return struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each id sequence to bytes; null if it is null, truncated or has an unknown id."""
        is_aligned = pc.equal(
            pc.bit_wise_and(pc.binary_length(packed_ids), ID_TYPE.itemsize - 1), 0
        )
        data, offsets = get_bytes_and_offsets(
            pc.if_else(is_aligned.fill_null(False), packed_ids, b"")
        )
        # Clamp out-of-range ids to the last token entry, which is a null sentinel.
        ids = np.minimum(data.view(ID_TYPE), len(self.tokens) - 1)
        decoded = concat_pieces(self.tokens.take(ids), offsets // ID_TYPE.itemsize)
        return pc.if_else(is_aligned, decoded, None)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add an ``ids`` column encoding the full ``text`` as little-endian uint32 token ids.

    Each match of ``pattern`` is encoded independently, with no special tokens. Letter and digit
    classes follow the Unicode version of the ``tokenizers`` package. No shuffle is needed.

    Null or empty text produces no ids, and neither texts nor pre-tokens have a length limit.
    Duplicate rows are each encoded, and empty input gives empty output. Other columns are
    preserved, but an existing ``ids`` column is replaced.
    """
    encode_udf = F.arrow_udf(
        _make_encoder(docs.sparkSession, vocabulary, pattern), "binary"
    )
    return docs.withColumn("ids", encode_udf(clean_text()))


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the bytes for ``ids``, which may not be valid UTF-8.

    It is null if ``ids`` is null, isn't a multiple of four bytes or contains an unknown id. Other
    columns are preserved, but an existing ``decoded`` column is replaced.
    """

    @F.arrow_udf("binary")
    def decode(packed_ids: pa.Array) -> pa.Array:
        return map_chunks(vocabulary.decode, packed_ids)

    return df.withColumn("decoded", decode("ids"))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id``, the ``ids`` from :func:`encode_texts` and their ``decoded`` bytes.

    Both steps run in one Python worker, whereas chaining the two operators would use two.
    """
    encode = _make_encoder(docs.sparkSession, vocabulary, pattern)

    @F.arrow_udf("ids binary, decoded binary")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in encode(batches):
            yield pa.StructArray.from_arrays(
                [ids, vocabulary.decode(ids)], ["ids", "decoded"]
            )

    result_df = docs.select("doc_id", encode_and_decode(clean_text()).alias("both"))
    return result_df.select("doc_id", "both.*")


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary, pattern: str
) -> Callable:
    pre_tokenizer = PreTokenizer(pattern)
    cache = create_worker_cache(spark)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_chunks(batch):
                pieces = pre_tokenizer.split(texts)
                yield encode_by_piece(
                    pieces,
                    lambda pre_tokens: vocabulary.encode(pre_tokens, cache.value),
                )

    return encode
