"""Season files on disk: which files count, and files whose goal columns differ in type."""

from __future__ import annotations

import os

import pytest

from compare import stored_rows

from matchform.plans.canonical import coerce_raw, unify_season_folder
from matchform.schemas import RAW_COLUMNS
from matchform.sources.season_files import is_season_file_name, list_season_files, read_season_files

RAW = "date string, home_team string, away_team string, {goals}, pull_timestamp string, data_source string"


def write(spark, path, rows, goals="home_goals string, away_goals string"):
    spark.createDataFrame(rows, RAW.format(goals=goals)).coalesce(1).write.parquet(path)


def test_file_names():
    assert is_season_file_name("matches_2019.parquet")
    assert not is_season_file_name("matches_all.parquet")
    assert not is_season_file_name(".matches_2019.parquet.tmp")
    assert not is_season_file_name(".matches_2019.parquet")
    assert not is_season_file_name("other.parquet")


def test_files_with_text_and_integer_goals_unify(spark, scratch):
    root = os.path.join(scratch, "raw")
    write(spark, f"{root}/matches_2019.parquet", [("2019-08-10 14:00:00", "A", "B", "2.0", "1", "t", "feed")])
    write(
        spark,
        f"{root}/matches_2020.parquet",
        [("2020-08-10T14:00:00Z", "B", "A", 3, 0, "t", None)],
        goals="home_goals bigint, away_goals bigint",
    )
    write(spark, f"{root}/matches_all.parquet", [("2019-08-10 14:00:00", "A", "B", "9", "9", "t", "stale")])
    write(spark, f"{root}/.matches_2021.parquet.tmp", [("2021-08-10 14:00:00", "A", "B", "9", "9", "t", "partial")])
    paths = list_season_files(spark, root)
    assert [os.path.basename(p) for p in paths] == ["matches_2019.parquet", "matches_2020.parquet"]
    rows = coerce_raw(read_season_files(spark, paths)).select("home_team", "home_goals", "away_goals").collect()
    assert sorted(tuple(r) for r in rows) == [("A", 2, 1), ("B", 3, 0)]


def test_folder_becomes_one_sorted_table(spark, scratch):
    root, path = os.path.join(scratch, "raw"), os.path.join(scratch, "unified")
    write(spark, f"{root}/matches_2019.parquet", [("2019-08-10 14:00:00", "A", "B", "2.0", "n/a", "t", "feed"), ("TBD", "C", "D", None, None, "t", "feed")])
    write(spark, f"{root}/deeper/matches_2018.parquet", [("2018-08-10T14:00:00Z", "B", "A", 3, 0, "t", None)], goals="home_goals bigint, away_goals bigint")
    table = unify_season_folder(spark, root, path)
    assert tuple(table.columns) == RAW_COLUMNS
    assert stored_rows(path, "home_team", "home_goals", "away_goals") == [("B", 3, 0), ("A", 2, None), ("C", None, None)]


def test_file_lacking_a_column_is_named(spark, scratch):
    root = os.path.join(scratch, "raw")
    spark.createDataFrame([("2019-08-10 14:00:00", "A")], "date string, home_team string").write.parquet(
        f"{root}/matches_2019.parquet"
    )
    with pytest.raises(ValueError, match=r"matches_2019.parquet: missing columns"):
        read_season_files(spark, list_season_files(spark, root))


def test_no_season_file_fails(spark, scratch):
    os.makedirs(os.path.join(scratch, "empty"))
    with pytest.raises(FileNotFoundError):
        list_season_files(spark, os.path.join(scratch, "empty"))


def test_archive_without_season_files_fails_the_job(spark):
    from matchform.plans.canonical import season_union

    archive = spark.createDataFrame(
        [("matches_all.parquet", 0, "2019-08-10 14:00:00", "A", "B", "1", "0", "t", "feed")],
        "source_file string, row_in_file bigint, date string, home_team string, away_team string, "
        "home_goals string, away_goals string, pull_timestamp string, data_source string",
    )
    with pytest.raises(Exception, match="no season files"):
        season_union(archive).collect()


def test_nanosecond_kickoffs_are_read(spark, scratch):
    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    root = os.path.join(scratch, "raw")
    os.makedirs(root)
    frame = pd.DataFrame(
        {
            "date": pd.to_datetime(["2019-08-10 14:00:00.123456789"], utc=True),
            "home_team": ["A"], "away_team": ["B"], "home_goals": [1], "away_goals": [0],
            "pull_timestamp": ["t"], "data_source": ["feed"],
        }
    )
    pq.write_table(pa.Table.from_pandas(frame), os.path.join(root, "matches_2019.parquet"))
    write(spark, f"{root}/matches_2020.parquet", [("2020-08-10T14:00:00Z", "B", "A", "3", "0", "t", None)])
    rows = coerce_raw(read_season_files(spark, list_season_files(spark, root))).select("date", "home_goals").collect()
    from datetime import datetime

    assert sorted(tuple(r) for r in rows) == [(datetime(2019, 8, 10, 14, 0, 0, 123456), 1), (datetime(2020, 8, 10, 14, 0), 3)]
