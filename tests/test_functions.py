"""Column functions: parsing, seasons, fixture ids, labels and flattening."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matchform.functions import coerce_goals, coerce_utc, infer_season, iso_utc_text, result_label


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_iso_text_shows_fraction_only_when_present(spark):
    df = one_column(spark, ["2023-08-11T19:00:00Z", "2023-08-11T19:00:00.25Z", None])
    got = [r[0] for r in df.select(iso_utc_text(coerce_utc(F.col("v")))).collect()]
    assert got == ["2023-08-11T19:00:00+00:00", "2023-08-11T19:00:00.250000+00:00", None]


def test_season_boundaries(spark):
    df = one_column(spark, ["2023-07-31 23:59:59", "2023-08-01 00:00:00", "2024-06-15 12:00:00", None])
    assert [r[0] for r in df.select(infer_season(coerce_utc(F.col("v")))).collect()] == [2022, 2023, 2023, None]


def test_season_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = one_column(spark, ["2023-08-01 03:00:00", "2023-08-01T00:30:00+01:00"])
        seasons = [r[0] for r in df.select(infer_season(coerce_utc(F.col("v")))).collect()]
        texts = [r[0] for r in df.select(iso_utc_text(coerce_utc(F.col("v")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert seasons == [2023, 2022]
    assert texts == ["2023-08-01T03:00:00+00:00", "2023-07-31T23:30:00+00:00"]


def test_lenient_kickoff_parse(spark):
    values = ["2019-08-10 14:00:00+00:00", "2019-08-10T14:00:00Z", "2019-08-10 14:00:00", "2019-08-10T15:00:00+01:00", "TBD", None, "junk"]
    got = [r[0] for r in one_column(spark, values).select(coerce_utc(F.col("v"))).collect()]
    noon = datetime(2019, 8, 10, 14, 0)
    assert got == [noon, noon, noon, noon, None, None, None]


def test_goal_coercion(spark):
    got = [r[0] for r in one_column(spark, ["2", "2.0", "x", "", None, "2d", "-", "n/a", "?"]).select(coerce_goals(F.col("v"))).collect()]
    assert got == [2, 2, None, None, None, None, None, None, None]
    with pytest.raises(Exception, match="whole number"):
        one_column(spark, ["2.5"]).select(coerce_goals(F.col("v"))).collect()


def test_result_labels(spark):
    df = spark.createDataFrame([(2, 1), (1, 1), (0, 3), (None, 1), (1, None)], "h bigint, a bigint")
    assert [r[0] for r in df.select(result_label(F.col("h"), F.col("a"))).collect()] == ["HW", "D", "AW", None, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_kickoffs_read_alike_in_every_session_zone(spark, zone):
    values = ["12:30", "2019-08-10T14:00Z", "2019-08-10 14:00:00", "2019-08-10T15:00:00.0+01:00", "2019-08-10", "2019", "2019-08-10T14:00:00 Europe/Paris", "TBD", "", None]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = [r[0] for r in one_column(spark, values).select(F.unix_seconds(coerce_utc(F.col("v")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    two = 1565445600  # 2019-08-10 14:00 UTC
    assert got == [None, two, two, two, two - 14 * 3600, None, None, None, None, None]
