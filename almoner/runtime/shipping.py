"""Distribute this package so that executors can import it."""

import io
import threading
import uuid
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from almoner.runtime.files import write_file
from almoner.runtime.staging import get_checkpoint_dir

PACKAGE = __name__.partition(".")[0]

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to all current and future executors, once per application.

    Operators that run NumPy inside tasks call this, so the package need not be installed on the cluster.
    """
    spark_context = spark.sparkContext
    with _lock:
        if spark_context.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_sources(resources.files(PACKAGE), PACKAGE):
                archive.writestr(name, source)
        path = f"{get_checkpoint_dir(spark)}/{PACKAGE}-{uuid.uuid4().hex}.zip"
        spark_context.addPyFile(write_file(spark, path, buffer.getvalue()))
        _shipped_app_ids.add(spark_context.applicationId)


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
