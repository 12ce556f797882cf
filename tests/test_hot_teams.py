"""The split plan for hot team keys gives exactly the one-task plan's values."""

from __future__ import annotations

import os

import pytest
from compare import spark_rows
from frames import MATCH_DDL, weekly

from matchform.operators.history import team_history
from matchform.operators.rolling import add_team_features, add_venue_splits, hot_teams
from matchform.plans.features import read_matches


def both_plans(history, **kw):
    whole = add_team_features(history, hot_team_rows=None, **kw)
    split = add_team_features(history, hot_team_rows=0, chunk_rows=7, **kw)
    return spark_rows(whole), spark_rows(split)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_split_plan_equals_whole_plan(spark, data_root, tables):
    history = team_history(read_matches(spark, os.path.join(data_root, tables)), unplayed="zero")
    whole, split = both_plans(history, window_size=3, venue_window=2)
    assert len(whole) == len(split)
    assert whole == split


def test_split_plan_with_nulls_inside_frames(spark):
    # Made-up fixtures: one team, scores missing now and then, a null kickoff.
    fixtures = [("A", None if i % 4 == 1 else i % 3, i % 2, "B" if i % 2 else "C") for i in range(40)]
    df = weekly(spark, [(h, hg, ag, a) if i % 3 else (a, hg, ag, h) for i, (h, hg, ag, a) in enumerate(fixtures)])
    extra = spark.createDataFrame([(99, None, "A", "D", 1, 1)], MATCH_DDL)
    history = team_history(df.unionByName(extra), unplayed="zero")
    whole, split = both_plans(history, window_size=2)
    assert whole == split


def test_hot_team_detection(spark):
    history = team_history(weekly(spark, [("A", 1, 0, "B"), ("A", 1, 0, "C"), ("D", 0, 0, "A")]))
    assert hot_teams(history, 2) == ["A"]
    assert sorted(spark_rows(add_venue_splits(history, 2, hot_team_rows=2, chunk_rows=1))) == sorted(
        spark_rows(add_venue_splits(history, 2, hot_team_rows=None))
    )


def test_split_plan_for_prior_means(spark, sf001):
    from matchform.operators.rolling import add_prior_means

    history = team_history(read_matches(spark, sf001), unplayed="drop")
    means = {"w2": ("win", 2), "w5": ("goals_for", 5)}
    assert spark_rows(add_prior_means(history, means, hot_team_rows=None)) == spark_rows(
        add_prior_means(history, means, hot_team_rows=0, chunk_rows=6)
    )
