"""Distribute this package to executors so they can import it without installing it."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from logloom.scratch import new_scratch_path
from logloom.sources.filesystem import Folder

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-sources.zip"

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source_path, source_path.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()


def ship_library(spark: SparkSession) -> None:
    """Ship the package sources to all current and future executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it came from an archive spark-submit already shipped.
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        folder = Folder(spark, new_scratch_path(spark, "code"))
        folder.write_bytes(_ARCHIVE_NAME, _zip_sources())
        sc.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")
        _shipped_app_ids.add(sc.applicationId)
