"""Access to the stored input tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchform.sources.sinks import stored_bytes

BYTES_PER_PARTITION = 2_000_000  # of stored fixtures, about 200,000


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_fixture_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table of fixtures, and raise the session's shuffle partitions to suit its size.

    A stored fixture takes some ten bytes, but hundreds as a row with features, so
    that tasks of the usual size would sort on disk.  The number is never lowered.
    """
    path = table_path(tables_dir, name)
    wanted = stored_bytes(spark, path) // BYTES_PER_PARTITION
    if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", wanted)
    return spark.read.parquet(path)
