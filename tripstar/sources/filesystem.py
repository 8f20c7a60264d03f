"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.isDirectory(hadoop_path)


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``directory``."""
    filesystem, hadoop_path = _resolve_filesystem(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    depth = pattern.count("/") + 1
    paths = (
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def make_directory(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    filesystem.mkdirs(hadoop_path)


def make_temp_directory(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file or an empty marker file. Fails if the path already exists."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system. The target must not exist."""
    filesystem, target_path = _resolve_filesystem(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        _resolve_filesystem(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def remove_directory(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories created by the same job."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    filesystem.cancelDeleteOnExit(hadoop_path)
    filesystem.delete(hadoop_path, True)
