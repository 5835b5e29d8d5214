"""Versioned output directories and small metadata files on any Hadoop-compatible file system.

Outputs are never deleted. Each write creates a new version (``v0001``, ``v0002`` and so on), and
readers use the latest complete one. Readers therefore never see a partially overwritten output,
and a mistyped path cannot wipe a directory.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_ABORTABLE_STREAM_CAPABILITY = "fs.capability.outputstream.abortable"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves the path to."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted non-hidden entry names, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def _resolve_without_checksums(spark: SparkSession, path: str):
    """Like ``resolve_path``, but bypass checksums on the local file system.

    A file and its checksum file cannot be replaced together atomically.
    """
    fs, hadoop_path = resolve_path(spark, path)
    is_local = fs.getUri().getScheme() == "file"
    return fs.getRawFileSystem() if is_local else fs, fs.makeQualified(hadoop_path)


def _write_bytes(fs, hadoop_path, content: bytes) -> None:
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
        stream.flush()
        if stream.hasCapability("hsync"):
            stream.hsync()
    finally:
        stream.close()


def _rename_with_overwrite(spark: SparkSession, fs, src_path, dst_path) -> None:
    """Rename a file, overwriting the destination. On HDFS this requires the ``FileContext`` API."""
    if not fs.rename(src_path, dst_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(dst_path.toUri(), fs.getConf())
        file_context.rename(src_path, dst_path, options)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, so an interrupted write leaves the old or new file intact.

    The content is written to a hidden temporary file, which is then renamed. Object stores such as
    S3 have no atomic rename, but only expose completed uploads, so they are written to directly.
    """
    fs, hadoop_path = _resolve_without_checksums(spark, path)
    if fs.hasPathCapability(hadoop_path, _ABORTABLE_STREAM_CAPABILITY):
        _write_bytes(fs, hadoop_path, content)
    else:
        temp_path = hadoop_path.getParent().suffix(
            f"/.{hadoop_path.getName()}.{uuid.uuid4().hex}"
        )
        _write_bytes(fs, temp_path, content)
        _rename_with_overwrite(spark, fs, temp_path, hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Read a small file, returning None if it does not exist."""
    fs, hadoop_path = _resolve_without_checksums(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document, atomically replacing any existing file."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document, returning None if it is missing or malformed."""
    try:
        return json.loads(read_bytes(spark, path) or b"")
    except ValueError:
        return None


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(
        int(name[1:])
        for name in list_children(spark, path)
        if re.fullmatch(r"v\d{4,}", name)
    )


@contextmanager
def next_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the directory for an output's next version, and commit it if the block succeeds."""
    version_dir = f"{path}/v{max(_list_versions(spark, path), default=0) + 1:04d}"
    yield version_dir
    if not exists(spark, f"{version_dir}/{_SUCCESS_MARKER}"):
        write_json(spark, f"{version_dir}/{_SUCCESS_MARKER}", {})


def latest_version(spark: SparkSession, path: str) -> str:
    """Return the directory of an output's latest committed version."""
    for version in reversed(_list_versions(spark, path)):
        if exists(spark, f"{path}/v{version:04d}/{_SUCCESS_MARKER}"):
            return f"{path}/v{version:04d}"
    raise FileNotFoundError(f"There is no complete output in {path}")
