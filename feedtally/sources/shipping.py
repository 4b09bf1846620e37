"""Distribute this package to executors, for jobs that run its NumPy code inside tasks."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from feedtally.sources.scratch import write_shared_file

_PACKAGE_DIR = Path(__file__).parents[1]
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIPPING_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the package importable on executors, unless it was already deployed as an archive."""
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if sc in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
                )
        sc.addPyFile(
            write_shared_file(spark, "feedtally-workers.zip", zip_buffer.getvalue())
        )
        _SHIPPED_CONTEXTS.add(sc)
