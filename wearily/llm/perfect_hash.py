"""Minimal perfect hashing of a fixed set of byte strings, using the hash-and-displace algorithm."""

from collections.abc import Sequence
from itertools import count, repeat

import numpy as np
import xxhash

# Number of candidate displacements tested per vectorized batch for a bucket.
_TRIALS = 32


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without collisions.

    Keys are hashed into n buckets. Buckets with multiple keys are processed largest first, and each
    gets a displacement that maps all its keys to free slots. Single-key buckets are assigned a free
    slot directly. Unknown keys map to an arbitrary slot in the same range.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        if not keys or len(set(keys)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys, at least one")
        self.size = len(keys)
        for self.seed in count():
            hashes = self._hashes(keys)
            if len(np.unique(hashes)) == self.size:
                break
        buckets = self._reduce(hashes)
        sizes = np.bincount(buckets, minlength=self.size)
        hashes_by_bucket = hashes[np.argsort(buckets)]
        ends = np.cumsum(sizes)
        self.displacements = np.zeros(self.size, np.int32)
        is_free = np.ones(self.size, bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            bucket_hashes = hashes_by_bucket[
                ends[bucket] - sizes[bucket] : ends[bucket]
            ]
            self.displacements[bucket] = self._place(bucket_hashes, is_free)
        self.displacements[sizes == 1] = ~np.flatnonzero(is_free)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return each key's slot. Callers must check the slot's own key to detect unknown keys."""
        hashes = self._hashes(keys)
        displacements = self.displacements[self._reduce(hashes)]
        return np.where(
            displacements < 0, ~displacements, self._displaced(hashes, displacements)
        )

    def _place(self, hashes: np.ndarray, is_free: np.ndarray) -> int:
        """Find a collision-free displacement for one bucket and mark its slots as occupied."""
        for start in count(0, _TRIALS):
            slots = np.sort(
                self._displaced(hashes, np.arange(start, start + _TRIALS)[:, None])
            )
            is_valid = is_free[slots].all(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(
                axis=1
            )
            if is_valid[first_valid := int(is_valid.argmax())]:
                is_free[slots[first_valid]] = False
                return start + first_valid

    def _hashes(self, keys: Sequence[bytes]) -> np.ndarray:
        hashes = map(xxhash.xxh3_64_intdigest, keys, repeat(self.seed))
        return np.fromiter(hashes, np.uint64, len(keys))

    def _displaced(self, hashes: np.ndarray, displacements: np.ndarray) -> np.ndarray:
        salted = hashes ^ (
            displacements.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )
        return self._reduce((salted * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32))

    def _reduce(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.size)).astype(np.int64)
