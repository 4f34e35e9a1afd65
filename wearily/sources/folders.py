"""Helpers for Hadoop-compatible file systems and the shared working directory."""

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists. Defaults to the directory itself."""
        return self._fs.exists(self._entry(name))

    def create(self, name: str = "") -> None:
        """Create the directory or a subdirectory if it does not exist."""
        self._fs.mkdirs(self._entry(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory. The path must exist."""
        return self._fs.getFileStatus(self._entry("")).isFile()

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of the directory or one of its entries."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def files(self) -> Iterator[tuple[bytes, int]]:
        """Lazily yield the name and size of each file, in arbitrary order.

        If the path is itself a file, yield only that file, with an empty name.
        """
        if self.is_file():
            yield b"", self.size()
        elif self.path.startswith("file:"):
            # Hadoop lists local directories eagerly and hides files named like checksum files.
            with os.scandir(os.fsencode(self.path.removeprefix("file:"))) as entries:
                for entry in filter(os.DirEntry.is_file, entries):
                    with suppress(FileNotFoundError):
                        yield entry.name, entry.stat().st_size
        else:
            listing = self._fs.listStatusIterator(self._entry(""))
            while listing.hasNext():
                if (status := listing.next()).isFile():
                    yield status.getPath().getName().encode(), status.getLen()

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of the directory or a subdirectory."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(name))
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not exist."""
        if self.exists(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"could not rename {self.child(name)} to {new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Callers should only delete entries they created."""
        self._fs.delete(self._entry(name), True)

    def copy_from(self, source: "Folder", name: str, new_name: str) -> None:
        """Copy a file from ``source`` into this directory."""
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            source._fs,
            source._entry(name),
            self._fs,
            self._entry(new_name),
            False,
            self._fs.getConf(),
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _entry(self, name: str):
        return self._path_class(self.child(name))


def split_file_path(spark: SparkSession, file_path: str) -> tuple[Folder, str]:
    """Split a file path into its parent directory and file name."""
    parent, separator, name = str(file_path).rpartition("/")
    return Folder(spark, parent + separator or "."), name


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and working tables: ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder that lasts as long as the process. On a
    cluster that would be a different disk on every machine, so the setting is required there.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wearily-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared directory."""
    return str(output_dir) if output_dir else new_folder_path(spark, "output")


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
