"""Distribute this package to the Python workers of a running Spark application."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from fleetgauge.sources import files
from fleetgauge.sources.scratch import new_scratch_path

_PACKAGE = Path(__file__).parent
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip and ship this package once per application, so executors can import it without installing it."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(_PACKAGE.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = f"{new_scratch_path(spark, 'package')}.zip"
        files.create_file(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
