"""Hadoop FileSystem helpers for operations the DataFrame API lacks. They work on any storage Spark can read."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a Hadoop glob pattern."""
    escaped_dir = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", folder)
    fs, hadoop_path = _get_fs_and_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents. Do nothing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a file, overwriting any existing content. Intended for small amounts of job state."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str, default: str) -> str:
    """Read a file written by ``write_text``, or return ``default`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return default
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class ScratchDirectory:
    """A uniquely named scratch directory. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{uuid.uuid4().hex}"

    def remove(self, marker: str) -> None:
        """Delete the marker file, then the directory, so a partially deleted directory is never treated as valid."""
        for path in (f"{self.path}/{marker}", self.path):
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
