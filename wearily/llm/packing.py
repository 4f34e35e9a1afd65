"""Sequence packing for multiple context lengths, and load balancing of training steps."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearily.functions.columns import lookup
from wearily.llm.arrow_texts import iter_chunks, parent_indices, get_bytes_and_offsets
from wearily.llm.ordering import with_index, with_ordinals
from wearily.llm.tables import stored, clean_text
from wearily.llm.tiers import pack_sequences
from wearily.llm.token_ids import ID_TYPE
from wearily.llm.tokenizing import TextEncoder

_PIECES_SCHEMA = """
    doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint,
    offset bigint, window int"""
# A sequence id stores a per-partition counter in this many low bits, below the partition id.
_SEQUENCE_BITS = 32


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    tiers: Sequence[int] = (128, 512, 2048),
    pool_tokens: int = 2**21,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and pack into the window sizes in ``tiers``.

    Documents are packed within their input partition, in pools of about ``pool_tokens`` tokens, so
    no text is shuffled. Each document is assigned to the smallest tier that fits it, each tier is
    packed, and leftover space in longer windows is filled from shorter tiers. Every sequence fills
    its window exactly, except the last in each pool. Which documents are packed together depends on
    the input partitioning.

    Returns one row per document piece: ``doc_id``, the ``start`` and ``length`` of its packed
    ``ids`` within the document's ``doc_tokens``, its ``sequence_id``, its ``offset`` in that
    sequence and the sequence's ``window``. Each token belongs to exactly one piece.

    Null and empty texts produce only ``eos_id``, and long texts are split across as many windows as
    needed. Null document ids stay null, duplicate rows are each packed, and ties in length are
    broken by input order. Empty input produces empty output. Other columns are ignored.
    """
    if not tiers or min(tiers) < 1:
        raise ValueError("tiers must be positive window sizes")
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    pool_bytes = pool_tokens * ID_TYPE.itemsize

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pos = 0
            for texts in iter_chunks(batch["text"], pool_bytes // 2):
                ids = pc.binary_join_element_wise(encoder.encode(texts), eos_bytes, b"")
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].slice(pos, len(ids)), "ids": ids}
                )
                pos += len(ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for pool in _iter_pools(encode_batches(batches), pool_bytes):
            pieces = _pack_pool(pool, tiers, next_id)
            next_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces
            pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("long"), clean_text().alias("text"))
    return texts.mapInArrow(pack_partition, _PIECES_SCHEMA)


def balance_steps(
    pieces: DataFrame, devices: int = 8, device_tokens: int = 8192
) -> DataFrame:
    """Add the training ``step`` and ``device`` assigned to each piece's sequence.

    Each step holds sequences from one tier, with ``device_tokens`` tokens per device. Sequences are
    sorted globally by attention cost, the sum of their pieces' squared lengths. Adjacent sequences
    share a step and are assigned to devices in zigzag order to avoid stragglers. Steps are numbered
    from 0 by tier and cost, so training should read them in random order. The last step of a tier
    may be partial. Other columns are preserved, but existing ``step`` and ``device`` columns are
    overwritten.
    """
    pieces = stored(pieces.drop("step", "device"), "packed-pieces")
    sequences = pieces.groupBy("sequence_id", "window").agg(
        F.sum(F.col("length") * F.col("length")).alias("cost")
    )
    ordered = with_ordinals(sequences, ["window", "cost", "sequence_id"])

    first_index, first_step, batch_size = {}, {}, {}
    index = step = 0
    for window, count in sorted(ordered.groupBy("window").count().collect()):
        first_index[window], first_step[window] = index, step
        batch_size[window] = devices * max(1, device_tokens // window)
        index += count
        step += -(-count // batch_size[window])

    def tier_value(values: dict[int, int]):
        return lookup(F.col("window"), values).cast("long")

    pos = F.col("index") - tier_value(first_index)
    zigzag_pos = pos % tier_value(batch_size) % (2 * devices)
    assignments = with_index(ordered).select(
        "sequence_id",
        (
            tier_value(first_step) + F.call_function("div", pos, tier_value(batch_size))
        ).alias("step"),
        F.least(zigzag_pos, 2 * devices - 1 - zigzag_pos).cast("int").alias("device"),
    )
    joined = pieces.join(assignments.hint("shuffle_hash"), "sequence_id")
    return joined.select(pieces["*"], "step", "device")


def _iter_pools(
    batches: Iterator[pa.RecordBatch], pool_bytes: int
) -> Iterator[pa.RecordBatch]:
    pool, buffered_bytes = [], 0
    for batch in batches:
        pool.append(batch)
        buffered_bytes += batch.nbytes if len(batch) else 0
        if buffered_bytes >= pool_bytes:
            yield pa.concat_batches(pool)
            pool, buffered_bytes = [], 0
    if buffered_bytes:
        yield pa.concat_batches(pool)


def _pack_pool(
    pool: pa.RecordBatch, tiers: Sequence[int], first_id: int
) -> pa.RecordBatch:
    data, byte_offsets = get_bytes_and_offsets(pool["ids"])
    doc_tokens = np.diff(byte_offsets) // ID_TYPE.itemsize
    windows, sequences = zip(*pack_sequences(doc_tokens.tolist(), tiers))
    lengths, doc_indices, starts = np.array(
        [piece for pieces in sequences for piece in pieces]
    ).T
    seq_indices = parent_indices([len(pieces) for pieces in sequences])
    token_offsets = np.cumsum(lengths) - lengths
    byte_starts = byte_offsets[doc_indices] + starts * ID_TYPE.itemsize
    byte_ranges = zip(
        byte_starts.tolist(), (byte_starts + lengths * ID_TYPE.itemsize).tolist()
    )
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": pa.array(
                [data[start:end].tobytes() for start, end in byte_ranges], pa.binary()
            ),
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": first_id + seq_indices,
            "offset": token_offsets
            - token_offsets[np.searchsorted(seq_indices, seq_indices)],
            "window": np.array(windows, np.int32)[seq_indices],
        }
    )
