"""Making this package importable by Python workers.

Pandas-UDF steps (ordered scans, matching) run functions of this package on
the executors. When the package is not installed there, it is zipped once
per Spark application and shipped with ``addPyFile``, the same mechanism as
``spark-submit --py-files``. The zip holds source code only, never data.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the Python path of every executor (once)."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    fd, path = tempfile.mkstemp(prefix="cohortkit-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(path)
    _SHIPPED.add(app)
