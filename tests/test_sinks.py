"""Publishing tables and season stores: refused overwrite, failed writes, empty seasons."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchform.schemas import RAW_SCHEMA
from matchform.sources.sinks import publish_table


def raw_rows(spark, competition, season, n):
    rows = [(competition, season, None, f"H{i}", f"A{i}", i, 0, "2024-01-01T00:00:00+00:00", "feed") for i in range(n)]
    return spark.createDataFrame(rows, "competition string, season bigint, " + RAW_SCHEMA.simpleString()[7:-1].replace(":", " "))


def test_publish_replaces_only_after_a_complete_write(spark, scratch):
    path = os.path.join(scratch, "table")
    publish_table(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="boom"):
        publish_table(failing, path)
    assert spark.read.parquet(path).count() == 3
    assert not [n for n in os.listdir(scratch) if "staging" in n]


def test_publish_refuses_overwrite_when_off(spark, scratch):
    path = os.path.join(scratch, "table")
    publish_table(spark.range(1), path)
    with pytest.raises(FileExistsError):
        publish_table(spark.range(2), path, overwrite=False)
    assert spark.read.parquet(path).count() == 1


def seasons(spark, *keys):
    return spark.createDataFrame(keys, "competition string, season bigint")


def test_written_intermediate_tables_can_be_removed(spark):
    from matchform.session import checkpointed, remove_checkpointed
    from matchform.sources.sinks import path_exists

    kept = checkpointed(spark.range(5))
    folder = kept.inputFiles()[0].rsplit("/", 1)[0]
    assert path_exists(spark, folder) and remove_checkpointed(spark) >= 1
    assert not path_exists(spark, folder) and remove_checkpointed(spark) == 0
