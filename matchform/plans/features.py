"""Pre-match feature tables built from a match table.

``build_match_features`` is the flagship pipeline::

    matches -> team history -> rolling, venue and rest features -> imputation -> one row per match

Data crosses the network at two shuffles: the history by team (every window
shares it) and the paired rows by fixture key.  The fills are one global
aggregate read back as a constant.  The jobs at the bottom run the pipeline
over a stored ``results`` table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.outcome import result_label as result_label_expr
from matchform.functions.parsing import coerce_utc
from matchform.operators.checks import require_columns, validate_window_size
from matchform.operators.history import team_history as unpivot_history
from matchform.operators.history import with_outcomes
from matchform.operators.imputation import (
    cold_start_default,
    cold_start_defaults as cold_start_table,
    fills_before_kickoff,
    fit_fill_values,
    impute_columns,
    impute_with_training_means,
    league_means as league_means_row,
    new_team_imputation as impute,
)
from matchform.operators.ordering import history_order as history_order_keys
from matchform.operators.ordering import match_order as match_order_keys
from matchform.operators.ordering import with_positions
from matchform.operators.rolling import (
    add_competition_form,
    add_days_rest,
    add_decayed_form,
    add_extended_rolling_features,
    add_form_of_upcoming,
    add_prior_means,
    add_rolling_form,
    add_team_features,
    add_venue_splits,
)
from matchform.operators.widen import match_level_features, pair_sides
from matchform.schemas import DEFAULT_DAYS_REST, MATCH_COLUMNS, MATCH_FEATURE_COLUMNS, OUTCOME_COLUMNS, ROLLING_COLUMNS, SIDE_VALUES
from matchform.session import broadcast_if_small, checkpointed
from matchform.sources.sinks import child_path, publish_table, scratch_root
from matchform.sources.tables import read_fixture_table

DEFAULT_WINDOW = 5
MAX_BROADCAST_KICKOFFS = 200_000


def build_team_form_history(
    matches: DataFrame,
    window_size: int = DEFAULT_WINDOW,
    unplayed: str = "drop",
    once: bool = False,
    **windows: int,
) -> DataFrame:
    """The enriched per-team history, before imputation (26 columns)."""
    history = unpivot_history(matches, unplayed=unplayed, outcomes=False)
    return add_team_features(history, window_size, once=once, **windows)


def build_match_features(
    matches: DataFrame,
    window_size: int = DEFAULT_WINDOW,
    unplayed: str = "drop",
    fills: DataFrame | None = None,
    materialize: bool = True,
    **windows: int,
) -> DataFrame:
    """One pre-match feature row per fixture with both a home and an away row (32 columns).

    ``window_size`` applies to every rolling column unless ``form_window``,
    ``venue_window`` or ``extended_window`` is given.  ``fills`` replaces the
    whole-table means with fills fitted elsewhere (see ``fit_fill_values``).

    The fills read the whole enriched history before any row can be filled, so
    the history is needed twice.  With ``materialize`` (the default) it is
    checkpointed once to the session's checkpoint folder, and the means and the
    pairing both read it there instead of repeating the scan, shuffle and sorts.
    """
    validate_window_size(window_size, "build_match_features")
    history = build_team_form_history(matches, window_size, unplayed, once=True, **windows)
    if materialize and fills is None:
        history = checkpointed(history.select("match_id", "date", "team", "opponent", "is_home", *ROLLING_COLUMNS, "days_rest"))
    return match_level_features(impute(history, fills), by_kickoff=True)


def build_point_in_time_features(matches: DataFrame, window_size: int = DEFAULT_WINDOW, unplayed: str = "drop") -> DataFrame:
    """The match feature table, each gap filled only from matches before the fixture's kickoff.

    Later fixtures never change an earlier row.  Where no earlier match has a
    value, and for fixtures without a date, the column's fixed default is used.
    """
    history = checkpointed(build_team_form_history(matches, window_size, unplayed))
    fills = fills_before_kickoff(history, ROLLING_COLUMNS)
    flagged = history.withColumn("is_new_team", F.col("days_rest").isNull().cast("long"))
    flagged = flagged.withColumn("days_rest", F.coalesce("days_rest", F.lit(DEFAULT_DAYS_REST).cast("long")))
    paired = pair_sides(flagged, SIDE_VALUES, "build_point_in_time_features").join(broadcast_if_small(fills, MAX_BROADCAST_KICKOFFS), "date", "left")
    filled = {
        f"{side}_{c}": F.coalesce(f"{side}_{c}", c, F.lit(cold_start_default(c))) for side in ("home", "away") for c in ROLLING_COLUMNS
    }
    return paired.withColumns(filled).select(*MATCH_FEATURE_COLUMNS)


def build_upcoming_features(matches: DataFrame, fills: DataFrame, window_size: int = DEFAULT_WINDOW) -> DataFrame:
    """The match feature table of the fixtures still to be played, from played ones only.

    ``fills`` (see ``fit_fill_values``) should be fitted on played fixtures.  A team's
    rows pass through one task, also those of a team with very many.
    """
    rows = add_form_of_upcoming(unpivot_history(matches, unplayed="zero"), window_size)
    return match_level_features(impute(rows, fills))


def select_fixtures(features: DataFrame, match_ids: Iterable | DataFrame) -> DataFrame:
    """Keep the fixtures whose ``match_id`` is chosen; unknown ids give no row, repeats one.

    A Python list becomes an ``IN`` predicate; a DataFrame of ids is a semi
    join, which Spark broadcasts only when its measured size is small.
    """
    if isinstance(match_ids, DataFrame):
        chosen = match_ids.select("match_id").filter(F.col("match_id").isNotNull())
        return features.join(chosen, "match_id", "left_semi")
    ids = [i for i in dict.fromkeys(match_ids) if i is not None]
    return features.filter(F.col("match_id").isin(ids))


def venue_contrast(features: DataFrame, match_ids: Iterable | DataFrame) -> DataFrame:
    """For chosen fixtures: both teams' venue win rates and whether the home side's two differ."""
    chosen = select_fixtures(features, match_ids)
    return chosen.select(
        "match_id",
        "home_team",
        "away_team",
        "home_rolling_win_rate_home",
        "home_rolling_win_rate_away",
        "away_rolling_win_rate_home",
        "away_rolling_win_rate_away",
        (~F.col("home_rolling_win_rate_home").eqNullSafe(F.col("home_rolling_win_rate_away"))).alias(
            "home_split_differs"
        ),
    )


def window_sweep(matches: DataFrame, window_sizes: Sequence[int] = (2, 3, 5), unplayed: str = "drop") -> DataFrame:
    """Both sides' imputed win rates for several window sizes, one row per size and fixture.

    Every size is computed in the same window pass and imputed with its own
    whole-table mean; the paired rows are then expanded per size, so the sweep
    costs the shuffles of one feature build, not one per size.
    """
    sizes = list(dict.fromkeys(window_sizes))
    if not sizes:
        raise ValueError("window_sweep: no window sizes")
    for n in sizes:
        validate_window_size(n, "window_sweep")
    history = unpivot_history(matches, unplayed=unplayed).select("match_id", "date", "team", "opponent", "is_home", "win")
    names = {f"rolling_win_rate_w{n}": ("win", n) for n in sizes}
    enriched = checkpointed(add_prior_means(history, names).drop("win"))
    filled = impute_columns(enriched, fit_fill_values(enriched, list(names)), list(names))
    paired = pair_sides(filled, list(names), "window_sweep")
    per_size = F.array(
        *[
            F.struct(
                F.lit(n).cast("long").alias("window_size"),
                F.col(f"home_rolling_win_rate_w{n}").alias("home_rolling_win_rate"),
                F.col(f"away_rolling_win_rate_w{n}").alias("away_rolling_win_rate"),
            )
            for n in sizes
        ]
    )
    out = paired.select("match_id", "home_team", "away_team", F.inline(per_size))
    return out.select(
        "window_size", "match_id", "home_team", "away_team", "home_rolling_win_rate", "away_rolling_win_rate"
    )


def in_season(features: DataFrame, season: int) -> DataFrame:
    """Rows whose kickoff lies in the season starting August 1 of ``season`` (UTC).

    Apply it after the features are computed, so early-season form still uses
    the previous season; filtering first would change the history.
    """
    start = coerce_utc(F.lit(f"{season}-08-01 00:00:00"))
    end = coerce_utc(F.lit(f"{season + 1}-08-01 00:00:00"))
    return features.filter((F.col("date") >= start) & (F.col("date") < end))


# Jobs over a stored results table -------------------------------------------------------------

KEY_COLUMNS = ("match_id", "is_home", "team", "date")


def read_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixtures of the ``results`` table as the feature steps take them."""
    results = read_fixture_table(spark, tables_dir, "results")
    require_columns(results, MATCH_COLUMNS, "read_matches")
    return results.select(*MATCH_COLUMNS)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpivot_history(read_matches(spark, tables_dir), unplayed="drop")


def team_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played fixtures of ``results`` as two team-perspective rows each."""
    return _history(spark, tables_dir)


def rolling_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate, goals for and goals against over each team's previous five matches."""
    out = add_rolling_form(_history(spark, tables_dir), DEFAULT_WINDOW)
    return out.select(*KEY_COLUMNS, *ROLLING_COLUMNS[:3])


def rolling_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points, goal difference and clean sheets per game over the previous five matches."""
    out = add_extended_rolling_features(_history(spark, tables_dir), DEFAULT_WINDOW)
    return out.select(*KEY_COLUMNS, *ROLLING_COLUMNS[9:])


def venue_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home and away form before every kickoff, carried onto the other venue."""
    out = add_venue_splits(_history(spark, tables_dir), DEFAULT_WINDOW)
    return out.select(*KEY_COLUMNS, *ROLLING_COLUMNS[3:9])


def days_rest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days since each team's previous match."""
    return add_days_rest(_history(spark, tables_dir)).select(*KEY_COLUMNS, "days_rest")


def _published(rows: DataFrame, name: str, order: list | None = None) -> DataFrame:
    path = child_path(scratch_root(rows.sparkSession, name), name)
    publish_table(rows, path, sort_by=order)
    return rows.sparkSession.read.parquet(path)


def _form_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_team_form_history(read_matches(spark, tables_dir))


def team_form_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the enriched per-team history, before imputation, sorted by kickoff, fixture id and home row first."""
    history = _form_history(spark, tables_dir)
    ordered = history.drop(*OUTCOME_COLUMNS).orderBy(*history_order_keys())
    return _published(with_outcomes(ordered).select(*history.columns), "team_form_history")


def league_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table mean of each rolling column (one row)."""
    return league_means_row(_form_history(spark, tables_dir), ROLLING_COLUMNS)


def cold_start_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rolling column's mean and fill."""
    return cold_start_table(_form_history(spark, tables_dir), ROLLING_COLUMNS)


def new_team_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-team history with gaps filled by whole-table means."""
    return impute(checkpointed(_form_history(spark, tables_dir)))


TRAINING_CUTOFF = "2024-08-01 00:00:00"


def train_period_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-team history filled with means fitted before 2024-08-01 UTC only."""
    return impute_with_training_means(checkpointed(_form_history(spark, tables_dir)), TRAINING_CUTOFF)


def match_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the flagship table, one pre-match feature row per played fixture, sorted by kickoff and fixture id."""
    return _published(build_match_features(read_matches(spark, tables_dir)), "match_features", match_order_keys())


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table with fills that never look ahead of a fixture's kickoff."""
    return build_point_in_time_features(read_matches(spark, tables_dir))


def decayed_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form over all earlier matches, of which each counts half as much every 90 days."""
    found = add_decayed_form(_history(spark, tables_dir), 90)
    return found.select(*KEY_COLUMNS, *[c for c in found.columns if c.startswith("decayed_")])


def upcoming_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One pre-match feature row per fixture of ``results`` that is still to be played."""
    fills = fit_fill_values(_form_history(spark, tables_dir), ROLLING_COLUMNS)
    return build_upcoming_features(read_matches(spark, tables_dir), fills)


def competition_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form of the clubs of ``pyramid_results``, restarted at each change of competition."""
    history = unpivot_history(read_fixture_table(spark, tables_dir, "pyramid_results"), unplayed="drop", keep=["competition"])
    return add_competition_form(history, DEFAULT_WINDOW).select("match_id", "is_home", "team", "competition", "date", *ROLLING_COLUMNS[:3])


SEASON = 2024


def season_match_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of season 2024, computed from the whole history."""
    return in_season(build_match_features(read_matches(spark, tables_dir)), SEASON)


def window_sweep_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rates of both sides for windows of 2, 3 and 5 matches."""
    return window_sweep(read_matches(spark, tables_dir), (2, 3, 5))


CONTRAST_WINDOW = 2


def venue_contrast_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue win rates (window 2) for the fixtures listed in ``results``.

    The chosen ids are every id of the table, passed as a DataFrame; ids of
    unplayed fixtures are not in the feature table and give no row.
    """
    matches = read_matches(spark, tables_dir)
    features = build_match_features(matches, CONTRAST_WINDOW)
    return venue_contrast(features, matches.select("match_id"))


def history_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each history row's place in the history's order."""
    numbered = with_positions(_history(spark, tables_dir), history_order_keys())
    return numbered.select("position", "match_id", "is_home", "team", "date")


def match_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match feature row's place in the feature table's order."""
    fixtures = pair_sides(_history(spark, tables_dir), (), "match_order")
    numbered = with_positions(fixtures, match_order_keys())
    return numbered.select("position", "match_id", "date")


def result_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-time outcome of every fixture; unplayed fixtures stay unlabelled."""
    results = read_fixture_table(spark, tables_dir, "results")
    return results.select("match_id", result_label_expr(F.col("home_goals"), F.col("away_goals")).alias("result"))


# Steps of the feature pipeline as jobs of their own -------------------------------------------

FLAG_KEY = ("match_id", "is_home", "team")


def outcome_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 win, draw and loss of each side of every played fixture."""
    return _history(spark, tables_dir).select(*FLAG_KEY, "goals_for", "goals_against", "win", "draw", "loss")


def clean_sheet_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for each side that conceded nothing, a 0-0 draw included."""
    return _history(spark, tables_dir).select(*FLAG_KEY, "goals_against", "clean_sheet")


def match_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League points of each side: 3 for a win, 1 for a draw."""
    return _history(spark, tables_dir).select(*FLAG_KEY, "win", "draw", "points")


def goal_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals scored minus goals conceded, for each side."""
    return _history(spark, tables_dir).select(*FLAG_KEY, "goals_for", "goals_against", "goal_difference")


def parse_date_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every results kickoff parsed strictly as a UTC instant (bad text would fail the job)."""
    from matchform.functions.parsing import parse_date_strict as strict

    results = read_fixture_table(spark, tables_dir, "results")
    return results.select(
        "match_id", F.col("date").alias("date_text"), strict(F.col("date"), results.schema["date"].dataType).alias("date")
    )


def new_team_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with no previous match of their team, flagged before rest is defaulted."""
    rest = days_rest(spark, tables_dir)
    return rest.withColumn("is_new_team", F.col("days_rest").isNull().cast("long"))


def rest_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of rest with a team's first match given the default of seven."""
    rest = days_rest(spark, tables_dir)
    return rest.withColumn("days_rest", F.coalesce(F.col("days_rest"), F.lit(DEFAULT_DAYS_REST).cast("long")))


def venue_carry_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The form each row carries from the other venue: away form on home rows, home form on away rows.

    These are the values taken from the team's latest earlier row at the other
    venue, so they are one match stale.
    """
    splits = venue_splits(spark, tables_dir)
    home = F.col("is_home") == 1
    return splits.select(
        *KEY_COLUMNS,
        F.when(home, F.col("rolling_win_rate_away")).otherwise(F.col("rolling_win_rate_home")).alias("carried_win_rate"),
        F.when(home, F.col("rolling_goals_for_away")).otherwise(F.col("rolling_goals_for_home")).alias("carried_goals_for"),
        F.when(home, F.col("rolling_goals_against_away"))
        .otherwise(F.col("rolling_goals_against_home"))
        .alias("carried_goals_against"),
    )


def side_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home side's imputed values of every fixture, prefixed ``home_``, keyed by fixture."""
    from matchform.operators.widen import side_view as view

    return view(new_team_imputation(spark, tables_dir), "home")


def match_level_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home and away rows paired per fixture before any gap is filled (the values stay null)."""
    history = _form_history(spark, tables_dir)
    flagged = history.withColumn("is_new_team", F.col("days_rest").isNull().cast("long"))
    return pair_sides(flagged, SIDE_VALUES, "match_level_join").select(*MATCH_FEATURE_COLUMNS)
