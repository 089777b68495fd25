"""Helpers for any file system Spark can access, and the protocol for publishing an output folder."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from urllib.parse import quote_plus, unquote_plus

from pyspark.sql import DataFrame, SparkSession

from kithgraph.settings import freeing_shuffles, apply_graph_tuning

COMPLETE_MARKER = "_SUCCESS"

# By default Spark creates no file splits under 4 MB, but far less compressed text is enough to keep a task busy.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 256 * 2**10

_PARQUET_CODEC = "spark.sql.parquet.compression.codec"
# Snappy uses several bytes for the leading zeros of every id; the fastest Zstandard level uses a few bits.
_ID_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class IncompleteOutputError(OSError):
    """Raised when an output folder is missing or only partially written and must not be read."""


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def delete_owned_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that this process created and named."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.delete(jvm_path, True)


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders of ``folder`` that have a completion marker."""
    fs, pattern = hadoop_path(spark, f"{folder}/*/{COMPLETE_MARKER}")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    )


def require_complete(spark: SparkSession, folder: str) -> None:
    if not is_complete(spark, folder):
        raise IncompleteOutputError(
            f"{folder} is missing or unfinished: it has no {COMPLETE_MARKER} marker"
        )


def require_new_folders(spark: SparkSession, *folders: str) -> None:
    """Fail fast if an output folder is unspecified, is listed twice or already exists."""
    if not all(folders):
        raise ValueError("an output folder is missing")
    if len({str(folder).rstrip("/") for folder in folders}) < len(folders):
        raise ValueError(f"output folders must differ: {folders}")
    for folder in folders:
        if exists(spark, folder):
            raise FileExistsError(f"{folder} already exists")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.create(jvm_path, False)) as stream:
        stream.write(text.encode())


def pin_parameters(spark: SparkSession, folder: str, **parameters: object) -> None:
    """Record the parameters a folder is built with, and raise if they differ from those already recorded."""
    for name, value in parameters.items():
        fs, pattern = hadoop_path(spark, f"{folder}/_parameters/{name}=*")
        marker = f"{name}={quote_plus(str(value))}"
        existing_markers = [
            status.getPath().getName() for status in fs.globStatus(pattern) or []
        ]
        if not existing_markers:
            fs.createNewFile(pattern.getParent().suffix(f"/{marker}"))
        elif existing_markers != [marker]:
            raise ValueError(
                f"{folder} was built with {unquote_plus(existing_markers[0])}, not {value}"
            )


def read_repartitioned(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet table whose rows are expensive to parse, repartitioning it if it is too small to be split."""
    df = spark.read.load(str(path), "parquet", schema)
    fs, jvm_path = hadoop_path(spark, path)
    size_bytes = sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(jvm_path)
    )
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * math.ceil(size_bytes / _MIN_SPLIT_BYTES)
        else df
    )


def write_new(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` to a folder that must not already exist, without a completion marker.

    Parquet tables without string or binary columns use a codec suited to ids, unless the session configures one.
    """
    apply_graph_tuning(df.sparkSession)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    has_text = any(
        "string" in dtype or "binary" in dtype
        for name, dtype in df.dtypes
        if name not in partition_by
    )
    if (
        file_format == "parquet"
        and not has_text
        and df.sparkSession.conf.get(_PARQUET_CODEC, None) is None
    ):
        writer = writer.options(**_ID_COMPRESSION_OPTIONS)
    with freeing_shuffles(df.sparkSession):
        writer.save(
            folder, file_format, partitionBy=list(partition_by), **(options or {})
        )


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging path to write to, then rename it to ``folder`` and mark it complete.

    A run that fails while writing leaves nothing at the final path, so it is safe to retry.
    The marker is written last, which protects readers on stores where a rename is not atomic.
    """
    require_new_folders(spark, folder)
    fs, target_path = hadoop_path(spark, folder)
    target_path = fs.makeQualified(target_path)
    staging_dir = f"{target_path.getParent().toString().rstrip('/')}/.{target_path.getName()}-{uuid.uuid4().hex}"
    _, staging_path = hadoop_path(spark, staging_dir)
    try:
        yield staging_dir
        require_new_folders(spark, folder)
        if not fs.rename(staging_path, target_path):
            raise OSError(f"could not move {staging_dir} to {folder}")
    except Exception:
        fs.delete(staging_path, True)
        raise
    fs.createNewFile(hadoop_path(spark, f"{folder}/{COMPLETE_MARKER}")[1])


def publish(df: DataFrame, folder: str, file_format: str = "parquet") -> DataFrame:
    """Atomically write ``df`` to a new ``folder`` and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with publishing(spark, folder) as staging_dir:
        write_new(df, staging_dir, file_format)
    return spark.read.schema(df.schema).format(file_format).load(str(folder))
