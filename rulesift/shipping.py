"""Distribute this package to executors that do not have it installed."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_shipping_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def _iter_module_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the session's Python workers, once per application.

    The archive is served from the SparkFiles root directory, which lives as long as the application.
    """
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        path = Path(
            SparkFiles.getRootDirectory(), "packaged", f"{__package__}-shipped.zip"
        )
        path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_module_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        sc.addPyFile(path.as_uri())
        _shipped_app_ids.add(sc.applicationId)
