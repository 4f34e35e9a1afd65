"""Merge-on-read tables whose write cost scales with the load size rather than the table size."""

import json
from collections import deque
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wearily.functions.dates import week_start
from wearily.sources.folders import Folder
from wearily.sources.stored import get_next_version, list_versions

# Number of recent commits retained for concurrent readers.
RETAINED_COMMITS = 4
# Compact a delta once at least this many newer deltas total at least this many times its size.
COMPACTION_FACTOR = 4
WEARER_BUCKETS = 4096

_COMMIT_FILE = "_commit.json"
_PARTITION_COLUMN = "_part"


class LoadId(NamedTuple):
    """Idempotency key for a load. Numbers increase monotonically within each source."""

    source: str
    number: int = 0


def partition_by_week(time_column: str) -> Column:
    """Return a weekly clustering expression for tables queried by recent dates."""
    return week_start(F.col(time_column))


def partition_by_wearer() -> Column:
    """Return a hash bucket clustering expression for tables queried by userid."""
    return F.pmod(F.xxhash64("userid"), F.lit(WEARER_BUCKETS))


class MergedTable:
    """A merge-on-read table that stores one Parquet delta per load.

    ``combine`` must return one row per key, be order-independent and accept its own output. Each
    delta is written to ``path/vN`` and becomes visible once its ``_commit.json`` exists. That file
    lists the active deltas and applied loads, so a crash never loses or duplicates data. Files are
    clustered by ``cluster_by``, a low-cardinality function of the key, to enable data skipping on
    lookups. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        cluster_by: Column | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._combine = combine
        self._layout = cluster_by
        self._own_versions: set[str] = set()
        self._readable: deque[set[str]] = deque(maxlen=RETAINED_COMMITS)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return _read_latest_commit(self._folder) is not None

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the merged rows, optionally filtered to those matching ``keys_df``."""
        commit = self._committed()
        df = self._read(commit, commit["deltas"])
        if keys_df is not None and self._layout is not None:
            partitions = [
                value for (value,) in keys_df.select(self._layout).distinct().collect()
            ]
            df = df.where(F.col(_PARTITION_COLUMN).isin(partitions))
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi")
        df = df.drop(_PARTITION_COLUMN)
        return self._combine(df) if len(commit["deltas"]) > 1 else df

    def deltas(self) -> DataFrame:
        """Read the unmerged delta rows. A key updated by several loads may have several rows."""
        commit = self._committed()
        return self._read(commit, commit["deltas"]).drop(_PARTITION_COLUMN)

    def merge(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Append ``df`` as a new delta, evaluating it only once.

        The merge is skipped if ``load_id`` was already applied; idempotent merges can omit it.
        Size-tiered compaction limits each row to a logarithmic number of rewrites.
        """
        commit = _read_latest_commit(self._folder) or {"deltas": {}, "loads": {}}
        if load_id and commit["loads"].get(load_id.source, -1) >= load_id.number:
            return
        changes_df = self._combine(df)
        if commit["deltas"] and self.deltas().dtypes != changes_df.dtypes:
            raise ValueError(
                f"the table at {self._folder.path} has other columns than the load"
            )
        loads = commit["loads"] | ({load_id.source: load_id.number} if load_id else {})
        delta_sizes = list(
            self._add_delta(changes_df, commit["deltas"], loads).values()
        )
        for start in range(len(delta_sizes) - COMPACTION_FACTOR):
            if COMPACTION_FACTOR * delta_sizes[start] <= sum(delta_sizes[start + 1 :]):
                return self.compact(keep=start)

    def compact(self, keep: int = 0) -> None:
        """Compact all but the oldest ``keep`` deltas into one without changing the merged rows."""
        commit = self._committed()
        deltas = list(commit["deltas"].items())
        if len(deltas) > keep + 1:
            df = self._read(commit, dict(deltas[keep:])).drop(_PARTITION_COLUMN)
            self._add_delta(self._combine(df), dict(deltas[:keep]), commit["loads"])

    def _committed(self) -> dict:
        if (commit := _read_latest_commit(self._folder)) is None:
            raise FileNotFoundError(
                f"no table has been committed at {self._folder.path}"
            )
        return commit

    def _read(self, commit: dict, deltas: Iterable[str]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(*map(self._folder.child, deltas))

    def _add_delta(
        self, df: DataFrame, base_deltas: dict[str, int], loads: dict
    ) -> dict[str, int]:
        """Commit ``df`` on top of ``base_deltas`` and return each active delta's size in bytes."""
        if self._layout is not None:
            keyed_df = df.withColumn(_PARTITION_COLUMN, self._layout)
            df = keyed_df.hint("rebalance", _PARTITION_COLUMN).sortWithinPartitions(
                _PARTITION_COLUMN
            )
        version = get_next_version(self._folder)
        df.write.parquet(self._folder.child(version))
        self._own_versions.add(version)
        deltas = base_deltas | {version: self._folder.size(version)}
        commit = {"schema": df.schema.jsonValue(), "deltas": deltas, "loads": loads}
        self._folder.write_text(f"{version}/{_COMMIT_FILE}", json.dumps(commit))
        self._readable.append(set(deltas))
        # Delete expired deltas to bound disk usage in long runs. Other runs' deltas are preserved.
        for expired_version in self._own_versions.difference(*self._readable):
            self._folder.remove(expired_version)
            self._own_versions.remove(expired_version)
        return deltas


def list_compacted_folders(table_dir: Folder) -> list[str]:
    """Return the paths of a merged table's deltas that are no longer active."""
    active = (_read_latest_commit(table_dir) or {"deltas": {}})["deltas"]
    older = [
        version
        for version in list_versions(table_dir)
        if version < max(active, default="")
    ]
    return [table_dir.child(version) for version in older if version not in active]


def _read_latest_commit(table_dir: Folder) -> dict | None:
    for version in reversed(list_versions(table_dir)):
        if table_dir.exists(f"{version}/{_COMMIT_FILE}"):
            return json.loads(table_dir.read_text(f"{version}/{_COMMIT_FILE}"))
    return None
