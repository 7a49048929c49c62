"""Make this package importable in Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

import talentlake

NAME = "talentlake-workers"
#: Executors fetch the archive from here when they start, so it stays until this process ends.
_folder = tempfile.TemporaryDirectory(prefix="talentlake-")


def ship_package(spark: SparkSession) -> None:
    """Send the package to the executors of ``spark``, once per application."""
    context = spark.sparkContext
    if f"{NAME}.zip" in context._python_includes:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(talentlake.__file__)))
    archive = shutil.make_archive(os.path.join(_folder.name, uuid.uuid4().hex, NAME), "zip", root, "talentlake")
    context.addPyFile(archive)
