"""Path and marker file utilities for any file system configured in the Spark session."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from quarterbook.errors import MissingInputError

# Jobs rely on the _SUCCESS marker, so enable it even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"There is nothing at {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def count_glob_matches(spark: SparkSession, directory: str, pattern: str) -> int:
    """Count the files and directories under ``directory`` that match a glob pattern."""
    file_system, hadoop_path = locate(spark, f"{escape_glob(directory)}/{pattern}")
    return len(file_system.globStatus(hadoop_path) or ())


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme and authority Spark would use."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a marker file, returning an empty string if it is missing or truncated."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else ""


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write one line to a marker file. The trailing newline marks the write as complete."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()
