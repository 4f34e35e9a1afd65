"""Sequence packing of a bounded pool of documents into context windows of several sizes."""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple


class DocumentSlice(NamedTuple):
    """A slice of ``length`` tokens at offset ``start``; ``document`` is the index in the pool."""

    length: int
    document: int
    start: int


def pack_sequences(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[DocumentSlice]]]:
    """Yield the window size and slices of each sequence. Only the last may be partially filled.

    Tiers are processed from largest to smallest. Full windows are split off each slice first.
    Remainders too long for the next tier are packed into the current one using best-fit decreasing.
    The gaps are then filled with slices from the smaller tiers.
    """
    pending = [
        DocumentSlice(length, doc_index, 0) for doc_index, length in enumerate(lengths)
    ]
    window_sizes = sorted(tiers, reverse=True)
    for window_size, next_size in zip(window_sizes, [*window_sizes[1:], 0]):
        remainders = []
        for doc_slice in pending:
            num_full, remainder = divmod(doc_slice.length, window_size)
            for start in range(
                doc_slice.start, doc_slice.start + num_full * window_size, window_size
            ):
                yield window_size, [
                    DocumentSlice(window_size, doc_slice.document, start)
                ]
            if remainder:
                remainders.append(
                    DocumentSlice(
                        remainder,
                        doc_slice.document,
                        doc_slice.start + num_full * window_size,
                    )
                )
        pending = sorted(s for s in remainders if s.length <= next_size)
        sequences = _pack_best_fit(
            [s for s in remainders if s.length > next_size], window_size
        )
        for slices in _fill_gaps(sequences, pending):
            yield window_size, slices
    if pending:
        yield window_sizes[-1], pending


def _pack_best_fit(
    slices: list[DocumentSlice], window_size: int
) -> list[tuple[int, list[DocumentSlice]]]:
    """Pack with best-fit decreasing and return each sequence's gap and slices, fullest first."""
    sequences: list[tuple[int, list[DocumentSlice]]] = []
    for doc_slice in sorted(slices, reverse=True):
        best_index = bisect_left(sequences, (doc_slice.length,))
        gap, packed = (
            sequences.pop(best_index)
            if best_index < len(sequences)
            else (window_size, [])
        )
        packed.append(doc_slice)
        insort(sequences, (gap - doc_slice.length, packed))
    return sequences


def _fill_gaps(
    sequences: list[tuple[int, list[DocumentSlice]]], fillers: list[DocumentSlice]
) -> Iterator[list[DocumentSlice]]:
    """Fill each sequence from the sorted ``fillers``, leaving all unused slices in that list.

    Each gap takes the longest filler that fits, and a filler is split only if none fits. When the
    fillers run out, the least full sequence is unpacked to supply more.
    """
    num_processed = 0
    while num_processed < len(sequences):
        gap, packed = sequences[num_processed]
        num_processed += 1
        while gap:
            if not fillers and num_processed == len(sequences):
                fillers.extend(sorted(packed))
                return
            if not fillers:
                fillers.extend(sorted(sequences.pop()[1]))
            num_fitting = bisect_right(fillers, gap, key=attrgetter("length"))
            filler = fillers.pop(num_fitting - 1)
            if filler.length > gap:
                insort(
                    fillers,
                    DocumentSlice(
                        filler.length - gap, filler.document, filler.start + gap
                    ),
                )
                filler = filler._replace(length=gap)
            packed.append(filler)
            gap -= filler.length
        yield packed
