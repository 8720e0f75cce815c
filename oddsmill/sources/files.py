"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import functools

from pyspark import SparkContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


@functools.lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a pattern. Only directories above a ``*`` are listed."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or directory exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, *parts: str) -> str:
    """Join ``parts`` into a fully qualified path, independent of the working directory."""
    fs, path = _get_filesystem_and_path(spark, "/".join(parts))
    return fs.makeQualified(path).toString()


def make_dirs(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if the path already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    fs.create(path, False).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot rename {source} to {target}")


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates ``_SUCCESS`` on commit, regardless of the cluster default."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def list_committed_dirs(spark: SparkSession, parent: str) -> list[str]:
    """Return the subdirectory names committed by a :func:`writer_with_success_marker`."""
    return [marker.split("/")[-2] for marker in glob(spark, f"{parent}/*/_SUCCESS")]
