"""Directory listing and small-file I/O through the Hadoop file system that Spark uses for a path."""

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import SparkSession


def locate(
    spark: SparkSession, path: str, settings: Mapping[str, str] | None = None
) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``.

    Hadoop caches one connection per store, so ``settings`` only take effect the first time that store is accessed.
    """
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if settings:
        hadoop_conf = getattr(spark._jvm, "org.apache.hadoop.conf.Configuration")(
            hadoop_conf
        )
        for name, value in settings.items():
            hadoop_conf.set(name, value)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(
    spark: SparkSession, path: str, settings: Mapping[str, str] | None = None
) -> str:
    """Return the fully qualified, unescaped form of ``path``, as Spark would resolve it."""
    file_system, hadoop_path = locate(spark, path, settings)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, URI-encoded form of ``path``, without the scheme or host."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getRawPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a folder."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.isFile(hadoop_path)


def iter_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over a folder's entry names, including hidden ones. A missing folder is treated as empty."""
    file_system, hadoop_path = locate(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return (status.getPath().getName() for status in statuses)


def _iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    return (
        name for name in iter_names(spark, folder) if not name.startswith(("_", "."))
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those hidden from Spark. A missing folder is treated as empty."""
    return sorted(_iter_visible_names(spark, folder))


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains any entries that Spark would read."""
    return any(_iter_visible_names(spark, folder))


def get_folder_stats(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return a folder's recursive file count and total size in bytes."""
    file_system, hadoop_path = locate(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    file_system, target_path = locate(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(locate(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def append_records(
    spark: SparkSession, folder: str, name: str, records: list[dict]
) -> None:
    """Atomically append a small batch of records to a JSON table as a single new file."""
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    write_text(
        spark, temp_path, "".join(json.dumps(record) + "\n" for record in records)
    )
    move(spark, temp_path, f"{folder}/{name}.json")


def read_records(spark: SparkSession, folder: str) -> list[dict]:
    """Read all records from a small JSON table in file name order."""
    file_contents = (
        read_text(spark, f"{folder}/{name}") for name in list_names(spark, folder)
    )
    return [json.loads(line) for text in file_contents for line in text.splitlines()]
