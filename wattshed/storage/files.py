"""Small-file I/O and directory listings on any file system supported by Spark's Hadoop client."""

from __future__ import annotations

import string
from contextlib import closing
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to Arrow schemes for the file systems that tasks can open through Arrow.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing or is an empty folder."""
    fs, hadoop_path = resolve(spark, path)
    return not fs.exists(hadoop_path) or len(fs.listStatus(hadoop_path)) == 0


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_head(spark: SparkSession, path: str, length: int) -> bytes:
    """Read up to ``length`` bytes from the start of a file of any size."""
    fs, hadoop_path = resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(length))


def list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int | None]:
    """Map the name of each top-level entry in a folder to its size in bytes, or to None for subfolders."""
    fs, hadoop_path = resolve(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return {
        status.getPath().getName(): status.getLen() if status.isFile() else None
        for status in statuses
    }


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file unless the path exists. Return whether it was created."""
    fs, hadoop_path = resolve(spark, path)
    return fs.createNewFile(hadoop_path)


def rename_if_absent(spark: SparkSession, path: str, new_path: str) -> bool:
    """Rename a file unless the target exists. Return whether it was renamed.

    A partial file is never visible on any file system, but only some, such as HDFS, also guarantee that just one
    of two concurrent renames to the same target succeeds.
    """
    (fs, source), (_, target) = resolve(spark, path), resolve(spark, new_path)
    if fs.exists(target):
        return False
    if not (renamed := fs.rename(source, target)) and not fs.exists(target):
        raise OSError(f"{path} could not be renamed to {new_path}")
    return renamed


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path's fully qualified URI, including the file system scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def arrow_uri(uri: str) -> str | None:
    """Convert a Hadoop URI to an Arrow URI, or return None if the scheme is unsupported."""
    scheme, _, rest = uri.partition(":")
    return (
        f"{ARROW_SCHEMES[scheme]}:{quote(rest, string.punctuation)}"
        if scheme in ARROW_SCHEMES
        else None
    )


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
