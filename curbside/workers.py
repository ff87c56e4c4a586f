"""Make this library importable on a Spark session's Python workers."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from curbside.scratch import new_scratch_path
from curbside.sources.files import write_bytes_atomically

_PACKAGE_DIR = Path(__file__).parent
_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package source to the executors, once per SparkContext.

    This is a no-op when the package runs from a zip, since the executors already have it.
    """
    with _ship_lock:
        if spark.sparkContext in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
        path = f"{new_scratch_path(spark)}.zip"
        write_bytes_atomically(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_to.add(spark.sparkContext)
