"""Hadoop FileSystem helpers for any storage Spark supports: local disk, HDFS or an object store."""

import re

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def mark(spark: SparkSession, directory: str, marker: str) -> None:
    """Create an empty file named ``marker`` in ``directory``."""
    fs, marker_path = _get_fs_and_path(spark, f"{directory}/{marker}")
    fs.create(marker_path).close()


def list_dirs_with_marker(
    spark: SparkSession, parent_dir: str, marker: str
) -> list[str]:
    """Return the names of the immediate subdirectories of ``parent_dir`` that contain a ``marker`` file."""
    fs, pattern = _get_fs_and_path(spark, f"{parent_dir}/*/{marker}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so non-Spark readers resolve it to the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, fetched in bulk to avoid one JVM call per path."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(matches)[
        1:-1
    ]
    return re.split(r",(?=[a-z][a-z0-9+.-]*:/)", joined_paths) if joined_paths else []


def move_dir(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


def delete_dir(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on directories the caller wrote during the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.delete(hadoop_path, True)


def literal_path(path: str) -> str:
    """Escape glob characters so Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
