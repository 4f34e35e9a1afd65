"""Atomic writes to plain output directories that need no special reader.

New data is written to a temporary path that Spark readers ignore, then renamed into place. Replaced
data is archived, never deleted. Concurrent writers to the same output are not supported.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearily.frames import create_small_df
from wearily.sources.folders import Folder

# Subdirectory that holds the current version of an output.
CURRENT_FOLDER = "current"
# Bytes of staged Parquet data read per task. The decompressed data is many times larger.
STAGED_BYTES_PER_TASK = 8 * 2**20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


class StoredTable:
    """A Parquet table at ``path/current`` that is fully overwritten by each run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._latest() is not None

    def read(self) -> DataFrame:
        """Read the output of the last completed run."""
        if (latest := self._latest()) is None:
            raise FileNotFoundError(f"no table has been stored at {self._folder.path}")
        return self._spark.read.parquet(self._folder.child(latest))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        path = replace_folder(self._folder, CURRENT_FOLDER, rows.write.parquet)
        return self._spark.read.schema(rows.schema).parquet(path)

    def _latest(self) -> str | None:
        """Locate the current version, or the latest archived one after a crash between renames."""
        if self._folder.exists(CURRENT_FOLDER):
            return CURRENT_FOLDER
        versions = list_versions(self._folder, _history_folder_name(CURRENT_FOLDER))
        return (
            f"{_history_folder_name(CURRENT_FOLDER)}/{versions[-1]}"
            if versions
            else None
        )


def replace_folder(parent: Folder, name: str, write: Callable[[str], None]) -> str:
    """Call ``write`` with a temporary directory, rename it to ``name`` and return the final path.

    Any existing data is archived as the next version in ``_earlier-NAME``.
    """
    history_dir = _history_folder_name(name)
    parent.create(history_dir)
    temp_dir = f"{history_dir}/draft-{uuid.uuid4().hex}"
    write(parent.child(temp_dir))
    if parent.exists(name):
        parent.rename(name, f"{history_dir}/{get_next_version(parent, history_dir)}")
    parent.rename(temp_dir, name)
    return parent.child(name)


def list_replaced_folders(parent: Folder) -> list[str]:
    """Return the paths of the archived versions in ``parent``."""
    names = [
        name for name in parent.names() if parent.exists(_history_folder_name(name))
    ]
    return [
        parent.child(f"{_history_folder_name(name)}/{version}")
        for name in names
        for version in list_versions(parent, _history_folder_name(name))
    ]


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    return StoredTable(rows.sparkSession, path).replace(rows)


def save_lines(lines: DataFrame, path: str) -> str:
    """Write a single string column as UTF-8 text to ``path/current`` and return that path."""
    return replace_folder(
        Folder(lines.sparkSession, path), CURRENT_FOLDER, lines.write.text
    )


def append_idempotent(rows: DataFrame, path: str, batch_name: str) -> DataFrame:
    """Write ``rows`` to an append-only directory unless ``batch_name`` already exists.

    Return the stored batch in either case.
    """
    folder = Folder(rows.sparkSession, path)
    if not folder.exists(batch_name):
        temp_dir = f"_draft-{uuid.uuid4().hex}"
        rows.write.parquet(folder.child(temp_dir))
        folder.rename(temp_dir, batch_name)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.child(batch_name))


def read_appended(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read all batches in an append-only directory. Return an empty DataFrame if it is missing."""
    if not Folder(spark, path).exists():
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


@contextmanager
def staged(rows: DataFrame, path: str) -> Iterator[DataFrame]:
    """Stage a large DataFrame as Parquet in a subdirectory of ``path`` that is deleted on exit.

    Caching stores nested columns uncompressed and keeps the input's partition count. Staging gives
    each action column pruning and small splits whose count scales with the data. The split size is
    set session-wide until the context exits; a stream's micro-batches run in their own session.
    """
    spark = rows.sparkSession
    folder = Folder(spark, path)
    staging_dir = f"_staged-{uuid.uuid4().hex}"
    original_max_bytes = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    try:
        # Keep row groups small because they cannot be split across tasks.
        writer = rows.write.option("parquet.block.size", STAGED_BYTES_PER_TASK // 2)
        writer.parquet(folder.child(staging_dir))
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, STAGED_BYTES_PER_TASK)
        yield spark.read.schema(rows.schema).parquet(folder.child(staging_dir))
    finally:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, original_max_bytes)
        folder.remove(staging_dir)


def list_versions(folder: Folder, name: str = "") -> list[str]:
    """List the version names in a directory or subdirectory, oldest first."""
    return [entry for entry in folder.names(name) if re.fullmatch(r"v\d{10}", entry)]


def get_next_version(folder: Folder, name: str = "") -> str:
    """Return the next version name after those in :func:`list_versions`."""
    version_numbers = [int(version[1:]) for version in list_versions(folder, name)]
    return f"v{max(version_numbers, default=0) + 1:010d}"


def _history_folder_name(name: str) -> str:
    return f"_earlier-{name}"
