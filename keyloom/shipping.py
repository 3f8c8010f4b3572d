"""Make the library importable in the Python workers of executors that do not have it installed."""

import io
import threading
import weakref
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from keyloom.sources import storage
from keyloom.sources.scratch import ScratchFolder

_shipped_to = weakref.WeakSet()
_lock = threading.Lock()


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, archive_path: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{archive_path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{archive_path}/{entry.name}", entry.read_bytes())


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to all current and future executors, once per application."""
    with _lock:
        if spark.sparkContext in _shipped_to:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, resources.files(__package__), __package__)
        path = f"{ScratchFolder(spark, 'code').path}/{__package__}-source.zip"
        storage.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_to.add(spark.sparkContext)
