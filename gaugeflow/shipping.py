"""Make this package importable by Python workers on clusters where it is not installed."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from gaugeflow import scratch
from gaugeflow.sources import files

_PACKAGE = Path(__file__).resolve().parent
_ARCHIVE = "gaugeflow-modules.zip"


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to all executors, once per application.

    Does nothing if the package was submitted as an archive, since executors already have it.
    """
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(path.endswith(_ARCHIVE) for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    path = f"{scratch.create_temp_dir(spark)}/{_ARCHIVE}"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
