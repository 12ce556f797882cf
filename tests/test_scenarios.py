"""The feature pipeline on small hand-built fixtures, with exact expected values."""

from __future__ import annotations

import pytest
from frames import MATCH_DDL, weekly
from pyspark.sql import functions as F

from matchform.operators.history import team_history
from matchform.operators.imputation import new_team_imputation
from matchform.operators.rolling import add_days_rest, add_team_features, add_venue_splits
from matchform.plans.features import build_match_features, build_team_form_history
from matchform.schemas import MATCH_FEATURE_COLUMNS, ROLLING_COLUMNS

FORM5 = [("TeamA", 2, 0, "TeamB"), ("TeamB", 1, 0, "TeamA"), ("TeamA", 3, 1, "TeamC"), ("TeamC", 2, 0, "TeamA"), ("TeamA", 1, 1, "TeamD")]


def history_rows(df):
    return {(r["match_id"], r["team"]): r.asDict() for r in df.collect()}


def test_form5_history_matches_hand_computed_table(spark):
    h = history_rows(build_team_form_history(weekly(spark, FORM5), window_size=2))
    # Match 3, TeamA at home: previous two rows are a home win 2-0 and an away loss 0-1.
    r = h[(3, "TeamA")]
    assert r["rolling_win_rate"] == 0.5 and r["rolling_goals_for_avg"] == 1.0 and r["rolling_goals_against_avg"] == 0.5
    assert r["rolling_win_rate_home"] == 1.0 and r["rolling_win_rate_away"] is None
    assert r["rolling_points_per_game"] == 1.5 and r["rolling_goal_difference_per_game"] == 0.5
    assert r["rolling_clean_sheet_rate"] == 0.5 and r["days_rest"] == 7
    # Match 4, TeamA away: the home form is carried one match stale (2, not 2.5).
    r = h[(4, "TeamA")]
    assert r["rolling_goals_for_home"] == 2.0 and r["rolling_win_rate_away"] == 0.0
    assert r["rolling_goals_for_away"] == 0.0 and r["rolling_goals_against_away"] == 1.0
    # Match 5, TeamA at home: GF H is 2.5, and GA A is carried as 1, not 1.5.
    r = h[(5, "TeamA")]
    assert r["rolling_goals_for_home"] == 2.5 and r["rolling_goals_against_home"] == 0.5
    assert r["rolling_goals_against_away"] == 1.0 and r["rolling_goals_for_avg"] == 1.5
    for first in [(1, "TeamA"), (1, "TeamB"), (3, "TeamC"), (5, "TeamD")]:
        row = h[first]
        assert row["days_rest"] is None
        assert all(row[c] is None for c in ROLLING_COLUMNS)


def test_form5_fill_values_are_whole_table_means(spark):
    imputed = new_team_imputation(build_team_form_history(weekly(spark, FORM5), window_size=2))
    row = history_rows(imputed)[(1, "TeamA")]
    expected = {
        "rolling_win_rate": 5 / 12, "rolling_goals_for_avg": 7 / 6, "rolling_goals_against_avg": 4 / 3,
        "rolling_win_rate_home": 1.0, "rolling_win_rate_away": 0.0, "rolling_goals_for_home": 13 / 6,
        "rolling_goals_for_away": 0.0, "rolling_goals_against_home": 1 / 6, "rolling_goals_against_away": 1.0,
        "rolling_points_per_game": 5 / 4, "rolling_goal_difference_per_game": -1 / 6, "rolling_clean_sheet_rate": 1 / 4,
    }
    for c, v in expected.items():
        assert row[c] == pytest.approx(v, abs=1e-12), c
    assert row["days_rest"] == 7 and row["is_new_team"] == 1
    flags = {k: r["is_new_team"] for k, r in history_rows(imputed).items()}
    assert sum(flags.values()) == 4


def test_venue_form_is_one_match_stale(spark):
    # One team: home win, home loss, away match, home match; N = 2.
    fixtures = [("A", 1, 0, "B"), ("A", 0, 1, "C"), ("D", 1, 1, "A"), ("A", 2, 2, "E")]
    h = history_rows(add_venue_splits(team_history(weekly(spark, fixtures)), 2))
    assert [h[(i, "A")]["rolling_win_rate_home"] for i in (1, 2, 3, 4)] == [None, 1.0, 1.0, 0.5]


def test_cold_start_defaults_when_nothing_is_known(spark):
    feats = build_match_features(weekly(spark, [("H", 1, 0, "V")]), window_size=5).collect()
    assert len(feats) == 1
    r = feats[0].asDict()
    for side in ("home", "away"):
        assert r[f"{side}_is_new_team"] == 1 and r[f"{side}_days_rest"] == 7
        assert r[f"{side}_rolling_win_rate"] == 0.5
        assert r[f"{side}_rolling_win_rate_home"] == 0.5 and r[f"{side}_rolling_win_rate_away"] == 0.5
        assert r[f"{side}_rolling_clean_sheet_rate"] == 0.3
        others = [c for c in ROLLING_COLUMNS if "win_rate" not in c and "clean_sheet" not in c]
        assert all(r[f"{side}_{c}"] == 0.0 for c in others)


def test_no_leak_away_win_rate(spark):
    feats = build_match_features(weekly(spark, [("TeamA", 2, 0, "TeamB"), ("TeamB", 1, 3, "TeamA")]), window_size=2)
    row = feats.filter("match_id = 2").first()
    assert row["away_team"] == "TeamA"
    assert row["away_rolling_win_rate_away"] == pytest.approx(0.5)


def test_weekly_rest_before_imputation(spark):
    rest = add_days_rest(team_history(weekly(spark, [("TeamA", 1, 0, "TeamB")] * 3)))
    got = sorted((r["match_id"], r["days_rest"]) for r in rest.filter("team = 'TeamA'").collect())
    assert got == [(1, None), (2, 7), (3, 7)]


def test_rest_counts_whole_days(spark):
    df = spark.createDataFrame(
        [(1, "2024-01-01 20:00:00", "A", "B", 1, 0), (2, "2024-01-08 15:00:00", "A", "C", 1, 0)], MATCH_DDL
    )
    rest = {r["match_id"]: r["days_rest"] for r in add_days_rest(team_history(df)).filter("team = 'A'").collect()}
    assert rest == {1: None, 2: 6}


def test_equal_kickoffs_order_by_id_as_number(spark):
    df = spark.createDataFrame(
        [(10, "2024-01-01 15:00:00", "A", "B", 1, 0), (2, "2024-01-01 15:00:00", "A", "C", 0, 1)], MATCH_DDL
    )
    h = history_rows(add_days_rest(team_history(df)))
    assert h[(2, "A")]["days_rest"] is None and h[(10, "A")]["days_rest"] == 0


def test_sides_and_one_row_per_match(spark):
    feats = build_match_features(weekly(spark, [("A", 1, 0, "B"), ("B", 0, 1, "A"), ("A", 2, 1, "C")]), window_size=2)
    rows = {r["match_id"]: (r["home_team"], r["away_team"]) for r in feats.collect()}
    assert rows == {1: ("A", "B"), 2: ("B", "A"), 3: ("A", "C")}
    assert tuple(feats.columns) == MATCH_FEATURE_COLUMNS


def test_promoted_team_flags(spark):
    home = build_match_features(weekly(spark, [("VeteranFC", 2, 0, "AwayFC"), ("PromotedFC", 1, 0, "VeteranFC")]), 5)
    r = home.filter("match_id = 2").first()
    assert (r["home_is_new_team"], r["away_is_new_team"]) == (1, 0)
    away = build_match_features(weekly(spark, [("VeteranFC", 2, 0, "AwayFC"), ("VeteranFC", 1, 0, "PromotedFC")]), 5)
    r = away.filter("match_id = 2").first()
    assert (r["home_is_new_team"], r["away_is_new_team"]) == (0, 1)


def test_prefilled_values_stay(spark):
    values = [0.73, 1.9, 0.8, 0.81, 0.24, 2.1, 0.7, 0.6, 1.4, 2.2, 1.3, 0.5]
    ddl = "team string, date timestamp, match_id bigint, is_home bigint, days_rest bigint, " + ", ".join(
        f"{c} double" for c in ROLLING_COLUMNS
    )
    df = spark.createDataFrame([("A", None, 1, 1, None, *values)], ddl)
    r = new_team_imputation(df).first()
    assert [r[c] for c in ROLLING_COLUMNS] == values
    assert r["days_rest"] == 7 and r["is_new_team"] == 1


def test_nan_counts_as_missing(spark):
    ddl = "team string, match_id bigint, days_rest bigint, rolling_win_rate double"
    df = spark.createDataFrame([("A", 1, 3, float("nan")), ("A", 2, 3, 0.25), ("A", 3, 3, 0.75)], ddl)
    rows = {r["match_id"]: r["rolling_win_rate"] for r in new_team_imputation(df).collect()}
    assert rows == {1: 0.5, 2: 0.25, 3: 0.75}


@pytest.mark.parametrize("size", [0, -1])
def test_bad_window_size(spark, size):
    with pytest.raises(ValueError, match="window_size must be >= 1"):
        add_team_features(team_history(weekly(spark, [("A", 1, 0, "B")])), size)
    with pytest.raises(ValueError, match="window_size must be >= 1"):
        build_match_features(weekly(spark, [("A", 1, 0, "B")]), size)


def test_missing_columns(spark):
    df = spark.createDataFrame([(1,)], "wrong_col bigint")
    with pytest.raises(ValueError, match="missing columns"):
        team_history(df)
    with pytest.raises(ValueError, match="missing columns"):
        new_team_imputation(df)


def test_unplayed_modes(spark):
    df = spark.createDataFrame([(1, "2024-01-01 15:00:00", "A", "B", None, None)], MATCH_DDL)
    with pytest.raises(Exception, match="unplayed fixture"):
        team_history(df).collect()
    zero = team_history(df, unplayed="zero").collect()
    assert len(zero) == 2
    assert all(r["win"] == r["draw"] == r["loss"] == r["points"] == r["clean_sheet"] == 0 for r in zero)
    assert all(r["goal_difference"] is None for r in zero)
    assert team_history(df, unplayed="drop").count() == 0


def test_bad_date_text_fails_the_feature_steps(spark):
    df = spark.createDataFrame([(1, "not a date", "A", "B", 1, 0)], MATCH_DDL)
    with pytest.raises(Exception, match="cannot parse date"):
        team_history(df).collect()


def test_duplicate_fixture_key_fails(spark):
    df = spark.createDataFrame(
        [(1, "2024-01-01 15:00:00", "A", "B", 1, 0), (1, "2024-01-08 15:00:00", "A", "B", 2, 0)], MATCH_DDL
    )
    with pytest.raises(Exception, match="duplicate fixture key"):
        build_match_features(df, 2).collect()


def test_null_team_rows_get_null_features(spark):
    df = spark.createDataFrame(
        [(1, "2024-01-01 15:00:00", None, "B", 1, 0), (2, "2024-01-08 15:00:00", None, "C", 1, 0)], MATCH_DDL
    )
    h = build_team_form_history(df, 2).filter(F.col("team").isNull()).collect()
    assert len(h) == 2 and all(r["rolling_win_rate"] is None and r["days_rest"] is None for r in h)
