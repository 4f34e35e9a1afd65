"""Read and write folders that store one message per file."""

import math
import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearily.frames import create_small_df
from wearily.sources.folders import Folder, new_folder_path
from wearily.sources.stored import read_appended

# Maximum number of file names held in memory at once.
LISTING_PAGE = 50_000
# Target bytes per task, target bytes per Arrow batch, and the estimated cost of opening a file.
TASK_BYTES = 128 * 2**20
BATCH_BYTES = 8 * 2**20
OPEN_COST_BYTES = 64 * 2**10
# Maximum file name length on common file systems.
MAX_NAME_BYTES = 255

_MANIFEST_SCHEMA = "name binary, size bigint"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in ``folder`` as UTF-8 into a single row of file_name and body.

    The folder is listed once, with pagination, into a manifest distributed across the executors.
    Unlike Spark's file sources, this includes empty files and files with hidden or temporary names.
    A file deleted after the listing has a null body. ``folder`` may also be a single file's path.
    """
    source = Folder(spark, folder)
    manifest, cost_bytes = _build_manifest(spark, source)
    source_path = source.path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _open_file_system(source_path)
        for batch in batches:
            names, bodies, buffered_bytes = [], [], 0
            for row_number, name in enumerate(batch["name"].to_pylist(), 1):
                path = posixpath.join(root.encode(), name).rstrip(b"/")
                names.append(posixpath.basename(path).decode(errors="backslashreplace"))
                bodies.append(_read_file(file_system, path))
                buffered_bytes += len(bodies[-1] or b"")
                if buffered_bytes >= BATCH_BYTES or row_number == len(batch):
                    yield pa.record_batch(
                        {"name": names, "body": pa.array(bodies, pa.binary())}
                    )
                    names, bodies, buffered_bytes = [], [], 0

    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(cost_bytes / TASK_BYTES)
    )
    files = manifest.repartition(n_tasks, "name").mapInArrow(
        read_partition, "name string, body binary"
    )
    return files.select(F.col("name").alias("file_name"), F.col("body").cast("string"))


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write each body, byte for byte, to the file ``folder/file_name``.

    Executors write to a staging folder and then rename, so failed or duplicate task attempts leave
    no partial output files. Spark's built-in writers don't support custom file names.
    """
    target = Folder(documents.sparkSession, folder)
    staging_dir = f".drafts-{uuid.uuid4().hex}"
    target.create(staging_dir)
    target_path = target.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _open_file_system(target_path)
        for batch in batches:
            for name, body in zip(batch["file_name"].to_pylist(), batch["body"]):
                if name in ("", ".", "..") or posixpath.basename(name) != name:
                    raise ValueError(f"{name!r} is not the name of a file")
                staging_path = f"{root}/{staging_dir}/{uuid.uuid4().hex}"
                with file_system.open_output_stream(
                    staging_path, compression=None
                ) as stream:
                    stream.write(body.as_buffer())
                file_system.move(staging_path, f"{root}/{name}")
            yield batch.select(["file_name"])

    written = documents.select("file_name", "body").mapInArrow(
        write_partition, "file_name string"
    )
    written.write.format("noop").mode("append").save()
    target.remove(staging_dir)


def safe_file_name(file_name: Column) -> Column:
    """Return the file name if it is valid, otherwise a unique replacement based on its SHA-256."""
    is_too_long = F.octet_length(file_name) > MAX_NAME_BYTES
    is_invalid = is_too_long | file_name.rlike(r"\A\.{0,2}\z|[/\x00]")
    return F.when(is_invalid, F.concat(F.lit("~"), F.sha2(file_name, 256))).otherwise(
        file_name
    )


def unpack_documents(documents: DataFrame, folder: str) -> str:
    """Write each row of file_name and body as a file, sanitizing invalid file names."""
    write_documents(
        documents.withColumn("file_name", safe_file_name(F.col("file_name"))), folder
    )
    return folder


def restore_file_names(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Map sanitized file names in ``rows`` back to the original names in ``documents``."""
    names = documents.select(
        safe_file_name(F.col("file_name")).alias("stored_as"), "file_name"
    )
    sanitized = names.where(F.col("stored_as") != F.col("file_name"))
    joined = rows.withColumnRenamed("file_name", "stored_as").join(
        sanitized, "stored_as", "left"
    )
    return joined.withColumn("file_name", F.coalesce("file_name", "stored_as")).select(
        *rows.columns
    )


def _build_manifest(spark: SparkSession, source: Folder) -> tuple[DataFrame, int]:
    """Return a manifest of file names and sizes, and the estimated total read cost in bytes."""
    listing = source.files()
    spill_path = new_folder_path(spark, "manifest")
    cost_bytes = 0
    while True:
        files = [
            {"name": name, "size": size} for name, size in islice(listing, LISTING_PAGE)
        ]
        cost_bytes += sum(file["size"] + OPEN_COST_BYTES for file in files)
        page = create_small_df(spark, files, _MANIFEST_SCHEMA)
        if len(files) < LISTING_PAGE:
            return (
                read_appended(spark, spill_path, _MANIFEST_SCHEMA).union(page),
                cost_bytes,
            )
        page.write.parquet(spill_path, mode="append")


def _open_file_system(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    if hadoop_path.startswith("file:"):
        return fs.LocalFileSystem(), hadoop_path.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", hadoop_path))


def _read_file(file_system: fs.FileSystem, path: bytes) -> bytes | None:
    try:
        if isinstance(file_system, fs.LocalFileSystem):
            stream = open(path, "rb")
        else:
            stream = file_system.open_input_file(path.decode())
    except FileNotFoundError:
        return None
    with stream:
        return stream.read()
