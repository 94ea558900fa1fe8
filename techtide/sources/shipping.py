"""Distribute this package to Python workers so it need not be installed on each node."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from techtide.sources.folders import Folder
from techtide.sources.scratch import scratch_folder

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-modules.zip"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package to scratch storage and register it with ``addPyFile``, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, scratch_folder(spark, "code"))
    folder.write_bytes(_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE}")
    _shipped_contexts.add(spark.sparkContext)
