"""Input tables kept as one Parquet dataset per name under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def folder_and_name(path: str) -> tuple[str, str | None]:
    """Folder to list and file-name filter for a dataset path.

    A dataset is either a folder or a single ``.parquet`` file; a file
    stream over a single file lists its folder with a name filter.
    """
    trimmed = path.rstrip("/")
    local = trimmed[len("file:"):] if trimmed.startswith("file:") else trimmed
    if trimmed.endswith(".parquet") and not os.path.isdir(local):
        folder, name = os.path.split(trimmed)
        return folder or ".", name
    return trimmed, None


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
