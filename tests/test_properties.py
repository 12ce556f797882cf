"""Laws of the feature pipeline on the stored results tables."""

from __future__ import annotations

from compare import spark_rows
from pyspark.sql import functions as F

from matchform.operators.history import team_history
from matchform.plans.features import build_match_features, build_team_form_history, read_matches


def test_partitioning_and_row_order_do_not_change_results(spark, sf001):
    matches = read_matches(spark, sf001)
    a = build_match_features(matches.repartition(3))
    b = build_match_features(matches.orderBy(F.col("match_id").desc()).repartition(7, "home_team"))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_m_fixtures_give_2m_history_rows_and_m_feature_rows(spark, sf001):
    played = read_matches(spark, sf001).filter("home_goals IS NOT NULL AND away_goals IS NOT NULL")
    m = played.count()
    assert team_history(played).count() == 2 * m
    assert build_match_features(played).count() == m


def test_a_score_never_changes_that_fixture_or_earlier_ones(spark, sf001):
    matches = read_matches(spark, sf001).filter("home_goals IS NOT NULL AND away_goals IS NOT NULL AND date IS NOT NULL")
    last = matches.orderBy(F.col("date").desc(), F.col("match_id").desc()).first()
    changed = matches.withColumn(
        "home_goals", F.when(F.col("match_id") == last["match_id"], F.col("home_goals") + 3).otherwise(F.col("home_goals"))
    )
    cols = ["match_id", "is_home"] + [c for c in build_team_form_history(matches).columns if c.startswith("rolling_")]
    before = build_team_form_history(matches).filter(F.col("date") <= F.lit(last["date"])).select(*cols)
    after = build_team_form_history(changed).filter(F.col("date") <= F.lit(last["date"])).select(*cols)
    assert spark_rows(before) == spark_rows(after)
