"""How often and in how many parts the jobs move their rows."""

from __future__ import annotations

import pytest
from frames import MATCH_DDL, weekly

from matchform.operators.ordering import match_order
from matchform.plans.canonical import sorted_canonical
from matchform.plans import features
from matchform.plans.features import build_match_features, build_team_form_history
from matchform.session import checkpointed
from matchform.sources import tables
from matchform.sources.sinks import publish_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairing_and_the_final_order_share_one_shuffle(spark):
    paired = build_match_features(weekly(spark, [("A", 1, 0, "B"), ("B", 2, 2, "A")]))
    steps = plan(paired.orderBy(*match_order()))
    assert steps.count("Exchange rangepartitioning") == 1
    assert "Exchange hashpartitioning" not in steps
    assert [r["match_id"] for r in paired.orderBy(*match_order()).collect()] == [1, 2]


@pytest.mark.parametrize("home", ["A", None])
def test_one_key_at_two_kickoffs_fails(spark, home):
    rows = [(1, "2024-01-01 12:00:00", home, "B", 1, 0), (1, "2025-01-01 12:00:00", home, "B", 1, 0)]
    with pytest.raises(Exception, match="duplicate fixture key"):
        build_match_features(spark.createDataFrame(rows, MATCH_DDL)).collect()


def test_canonical_sort_moves_each_name_once(spark):
    raw = spark.createDataFrame([], "date timestamp, home_team string, away_team string, home_goals bigint, away_goals bigint")
    moved = next(x for x in plan(sorted_canonical(raw.repartition(3))).splitlines() if "Sort [" in x)
    assert "_home_raw" not in moved and "_home_raw" not in plan(sorted_canonical(raw))


def test_large_tables_get_more_shuffle_partitions(spark, scratch, monkeypatch):
    spark.range(1000).write.parquet(f"{scratch}/results.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert tables.read_fixture_table(spark, scratch, "results").count() == 1000
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
        monkeypatch.setattr(tables, "BYTES_PER_PARTITION", 100)
        tables.read_fixture_table(spark, scratch, "results")
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) > int(before)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_written_steps_leave_no_shuffle_files(spark, scratch):
    def files() -> set[str]:
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for f in disk.getAllFiles().mkString("\n").splitlines() if (name := f.split("/")[-1]).startswith("shuffle_")}

    before = files()
    kept = checkpointed(spark.range(1000).repartition(3, "id"))
    publish_table(kept.repartition(3, "id"), f"{scratch}/table", sort_by=["id"])
    assert not files() - before


def test_outcomes_are_told_after_the_shuffle_by_team(spark):
    steps = plan(build_team_form_history(weekly(spark, [("A", 1, 0, "B"), ("B", 2, 2, "A")])))
    below = steps[steps.index("Exchange hashpartitioning(team") :]
    assert "goals_for" in below
    assert "AS win" not in below and "AS clean_sheet" not in below


def test_window_sweep_moves_only_wins(spark, monkeypatch):
    written = []
    monkeypatch.setattr(features, "checkpointed", lambda df: written.append(df.columns) or df)
    features.window_sweep(weekly(spark, [("A", 1, 0, "B")]), (2, 3))
    assert written == [["match_id", "date", "team", "opponent", "is_home", "rolling_win_rate_w2", "rolling_win_rate_w3"]]
