"""Make the library importable in Python workers.

Jobs that run pandas code on executors (``applyInPandas``, ``mapInPandas``)
refer to functions of this package, so the workers must be able to import
it. When the package is not installed on the cluster, it is zipped once per
SparkContext and added with ``addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors of the session (once per context)."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(pkg_dir)
    fd, path = tempfile.mkstemp(prefix="lendwise-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _SHIPPED.add(key)
