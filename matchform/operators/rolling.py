"""Per-team rolling features over each team's earlier matches.

A team's history is an irregular time series keyed by the exact team text and
ordered by kickoff, then fixture id, then home row first (nulls last).  All
features here look only at rows strictly before the current one, so none of
them leaks the match being predicted.

Plan shape: the history is hash-partitioned once by team.  Every window below
partitions by the team (the venue windows by team and venue, which the same
partitioning satisfies), so all features cost one shuffle and two sorts.
Windows with the same partition and order share one Window operator.

Rows with a null team get null features.  Such rows are spread over
partitions by a hash of their fixture key, so thousands of nameless rows never
pile into one task.  A named team with more rows than ``hot_team_rows`` is
computed by the split plan in ``hot_teams`` instead, over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchform.functions.calendar import MICROS_PER_DAY, utc_micros
from matchform.operators.checks import fail_where, id_text, require_columns, validate_window_size
from matchform.operators.history import with_outcomes
from matchform.schemas import FEATURES, OUTCOME_COLUMNS, Feature

_SPREAD = "_null_team_spread"

FORM_REQUIRED = ("team", "date", "match_id", "is_home", "win", "goals_for", "goals_against")
EXTENDED_REQUIRED = ("team", "date", "match_id", "is_home", "points", "goal_difference", "clean_sheet")
REST_REQUIRED = ("team", "date", "match_id", "is_home")
_TIEBREAK = ("opponent", "goals_for", "goals_against")


def history_order() -> list[Column]:
    """Order of a team's rows: kickoff, fixture id, home row first; nulls last.

    Rows equal in all three (possible only when a fixture id repeats with
    other spellings of the opponent) are ordered by opponent and goals, so the
    features never depend on how rows happen to be partitioned.
    """
    return [
        F.col("date").asc_nulls_last(),
        F.col("match_id").asc_nulls_last(),
        F.col("is_home").desc_nulls_last(),
    ]


def _window_order(columns: list[str] | None = None) -> list[Column]:
    present = _TIEBREAK if columns is None else [c for c in _TIEBREAK if c in columns]
    return history_order() + [F.col(c).asc_nulls_last() for c in present]


def _with_spread(history: DataFrame) -> DataFrame:
    # Null for named teams, so the key is the team itself; a per-row hash for
    # rows without a team, which then sit alone and spread over partitions.
    spread = F.when(F.col("team").isNull(), F.xxhash64("match_id", "is_home"))
    return history.withColumn(_SPREAD, spread)


def _by_team(history: DataFrame) -> DataFrame:
    """Hash-partition by team once, so the team and team-venue windows share it."""
    return _with_spread(history).repartition("team", _SPREAD)


def _fail_on_repeats(history: DataFrame) -> DataFrame:
    """Fail if a team has two rows for the same side of one fixture key, whatever their kickoffs."""
    same = Window.partitionBy("team", _SPREAD, "is_home", "match_id", "opponent")
    counted = history.withColumn("_times", F.count(F.lit(1)).over(same))
    return fail_where(counted, F.col("_times") > 1, F.concat(F.lit("duplicate fixture key (match_id="), id_text(history), F.lit(")"))).drop("_times")


def _team_window(columns: list[str] | None = None) -> WindowSpec:
    return Window.partitionBy("team", _SPREAD).orderBy(*_window_order(columns))


def _venue_window(columns: list[str] | None = None) -> WindowSpec:
    return Window.partitionBy("team", _SPREAD, "is_home").orderBy(*_window_order(columns))


def _named(value: Column) -> Column:
    return F.when(F.col("team").isNotNull(), value)


def _prior_mean(metric: str, window: WindowSpec, size: int) -> Column:
    # Mean over the up to `size` rows just before this one; a null value keeps
    # its slot in the frame but is left out of the mean.
    return F.avg(F.col(metric)).over(window.rowsBetween(-size, -1))


def _windowed_features(history: DataFrame, sizes: dict[str, int], rest: bool) -> DataFrame:
    """Add the features of the requested groups to a history partitioned by team."""
    selected = [f for f in FEATURES if f.group in sizes]
    venue: list[Feature] = [f for f in selected if f.venue is not None]
    overall: list[Feature] = [f for f in selected if f.venue is None]
    team_w = _team_window(history.columns)
    venue_w = _venue_window(history.columns)

    df = history
    if venue:
        # The mean over previous rows at the row's own venue, on rows at that venue only.
        staged = {
            f"_venue_{f.name}": F.when(
                F.col("is_home") == f.venue, _prior_mean(f.metric, venue_w, sizes[f.group])
            )
            for f in venue
        }
        df = df.withColumns(staged)

    cols: dict[str, Column] = {}
    for f in overall:
        cols[f.name] = _named(_prior_mean(f.metric, team_w, sizes[f.group]))
    running = team_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for f in venue:
        # Carry the latest venue value onto the team's later rows at either venue.
        cols[f.name] = _named(F.last(F.col(f"_venue_{f.name}"), ignorenulls=True).over(running))
    if rest:
        previous = F.lag(utc_micros(F.col("date"))).over(team_w)
        elapsed = utc_micros(F.col("date")) - previous
        # Whole 24-hour periods, rounded down; the difference is never negative.
        cols["days_rest"] = _named((elapsed - F.pmod(elapsed, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("long")
    df = df.withColumns(cols)
    return df.drop(*[f"_venue_{f.name}" for f in venue])


# A team with more rows than this is windowed by the split plan in ``hot_teams``.
DEFAULT_HOT_TEAM_ROWS = 1_000_000
# Rows per ordered chunk in the split plan.
DEFAULT_CHUNK_ROWS = 100_000
# Names of hot teams are broadcast; beyond this many, they are joined by a shuffle instead.
MAX_BROADCAST_HOT_TEAMS = 10_000


def hot_teams(history: DataFrame, min_rows: int) -> list[str]:
    """Names of teams with more than ``min_rows`` rows.

    One grouped count with map-side partial counts; only the names above the
    threshold reach the driver, and there are at most rows / ``min_rows`` of them.
    """
    counts = history.filter(F.col("team").isNotNull()).groupBy("team").agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.filter(F.col("_n") > min_rows).select("team").collect()]


def _features(
    history: DataFrame, sizes: dict[str, int], rest: bool, hot_team_rows: int | None, chunk_rows: int, once: bool = False
) -> DataFrame:
    """Window features: the one-shuffle plan for ordinary teams, the split plan for hot ones."""
    hot = hot_teams(history, hot_team_rows) if hot_team_rows is not None else []
    bare = {"goals_for", "goals_against"} <= set(history.columns) and not set(OUTCOME_COLUMNS) & set(history.columns)

    def checked(rows: DataFrame) -> DataFrame:
        rows = with_outcomes(rows) if bare else rows
        return _fail_on_repeats(rows) if once else rows

    if not hot:
        return _windowed_features(checked(_by_team(history)), sizes, rest)
    from matchform.operators.hot_teams import Spec, hot_team_features

    specs = [Spec(f.name, f.metric, f.venue, sizes[f.group]) for f in FEATURES if f.group in sizes]
    names = history.sparkSession.createDataFrame([(t, True) for t in hot], "team string, _hot boolean")
    if len(hot) <= MAX_BROADCAST_HOT_TEAMS:
        names = F.broadcast(names)
    flagged = history.join(names, "team", "left")
    ordinary = _windowed_features(checked(_by_team(flagged.filter(F.col("_hot").isNull()).drop("_hot"))), sizes, rest)
    crowded = checked(_with_spread(flagged.filter(F.col("_hot")).drop("_hot"))).drop(_SPREAD)
    split = hot_team_features(crowded, specs, rest, _window_order(history.columns), chunk_rows)
    return ordinary.drop(_SPREAD).unionByName(split, allowMissingColumns=True)


def _output(history: DataFrame, features: DataFrame, added: list[str]) -> DataFrame:
    keep = [c for c in history.columns if c not in added]
    return features.select(*keep, *added)


def add_rolling_form(
    history: DataFrame,
    window_size: int = 5,
    *,
    hot_team_rows: int | None = DEFAULT_HOT_TEAM_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Mean win rate, goals scored and goals conceded over the team's previous N matches."""
    validate_window_size(window_size, "add_rolling_form")
    require_columns(history, FORM_REQUIRED, "add_rolling_form")
    out = _features(history, {"form": window_size}, False, hot_team_rows, chunk_rows)
    return _output(history, out, [f.name for f in FEATURES if f.group == "form"])


def add_extended_rolling_features(
    history: DataFrame,
    window_size: int = 5,
    *,
    hot_team_rows: int | None = DEFAULT_HOT_TEAM_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Points per game, goal difference per game and clean-sheet rate over the previous N matches."""
    validate_window_size(window_size, "add_extended_rolling_features")
    require_columns(history, EXTENDED_REQUIRED, "add_extended_rolling_features")
    out = _features(history, {"extended": window_size}, False, hot_team_rows, chunk_rows)
    return _output(history, out, [f.name for f in FEATURES if f.group == "extended"])


def add_venue_splits(
    history: DataFrame,
    window_size: int = 5,
    *,
    hot_team_rows: int | None = DEFAULT_HOT_TEAM_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Home form and away form, each carried onto the team's matches at the other venue.

    On a row at venue v the value is the mean over the team's previous N rows at
    v.  On a row at the other venue it is the value of the team's latest earlier
    row at v, so a carried value is one match stale: after a home win and a home
    loss, the next away row shows a home win rate of 1, not 0.5.
    """
    validate_window_size(window_size, "add_venue_splits")
    require_columns(history, FORM_REQUIRED, "add_venue_splits")
    out = _features(history, {"venue": window_size}, False, hot_team_rows, chunk_rows)
    return _output(history, out, [f.name for f in FEATURES if f.group == "venue"])


def add_days_rest(
    history: DataFrame,
    *,
    hot_team_rows: int | None = DEFAULT_HOT_TEAM_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Whole days since the team's previous match; null on its first and around null dates."""
    require_columns(history, REST_REQUIRED, "add_days_rest")
    out = _features(history, {}, True, hot_team_rows, chunk_rows)
    return _output(history, out, ["days_rest"])


def add_team_features(
    history: DataFrame,
    window_size: int = 5,
    *,
    form_window: int | None = None,
    venue_window: int | None = None,
    extended_window: int | None = None,
    hot_team_rows: int | None = DEFAULT_HOT_TEAM_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    once: bool = False,
) -> DataFrame:
    """All twelve rolling features and days of rest, in one pass over one shuffle.

    Each group (overall form, venue form, extended form) may take its own
    window; ``window_size`` is the default for all three.  Values stay null where
    a team has no earlier match; imputation is a separate step.

    Teams with more than ``hot_team_rows`` rows are computed by the split plan
    of ``hot_teams`` in chunks of ``chunk_rows``; ``None`` turns the check off.
    With ``once``, a team with two rows for one side of a fixture fails the job.
    A history without any outcome column gets them here, after its shuffle.
    """
    sizes = {
        "form": window_size if form_window is None else form_window,
        "venue": window_size if venue_window is None else venue_window,
        "extended": window_size if extended_window is None else extended_window,
    }
    for group, size in sizes.items():
        validate_window_size(size, f"add_team_features ({group})")
    bare = not set(OUTCOME_COLUMNS) & set(history.columns)
    required = [c for c in dict.fromkeys(FORM_REQUIRED + EXTENDED_REQUIRED) if not bare or c not in OUTCOME_COLUMNS]
    require_columns(history, required, "add_team_features")
    out = _features(history, sizes, True, hot_team_rows, chunk_rows, once)
    return _output(history, out, [*OUTCOME_COLUMNS] * bare + [f.name for f in FEATURES] + ["days_rest"])


def add_prior_means(
    history: DataFrame,
    means: dict[str, tuple[str, int]],
    *,
    hot_team_rows: int | None = DEFAULT_HOT_TEAM_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add each named column as the mean of a metric over the team's previous N rows.

    ``means`` maps an output name to ``(metric, N)``.  All of them share one
    shuffle and one Window operator, whatever their sizes; hot teams take the
    split plan.
    """
    for name, (metric, size) in means.items():
        validate_window_size(size, f"add_prior_means ({name})")
    require_columns(history, REST_REQUIRED + tuple(m for m, _ in means.values()), "add_prior_means")
    team_w = _team_window(history.columns)
    cols = {name: _named(_prior_mean(metric, team_w, size)) for name, (metric, size) in means.items()}
    hot = hot_teams(history, hot_team_rows) if hot_team_rows is not None else []
    if not hot:
        return _output(history, _by_team(history).withColumns(cols), list(means))
    from matchform.operators.hot_teams import Spec, hot_team_features

    flags = history.sparkSession.createDataFrame([(t, True) for t in hot], "team string, _hot boolean")
    flagged = history.join(F.broadcast(flags) if len(hot) <= MAX_BROADCAST_HOT_TEAMS else flags, "team", "left")
    ordinary = _by_team(flagged.filter(F.col("_hot").isNull()).drop("_hot")).withColumns(cols).drop(_SPREAD)
    specs = [Spec(name, metric, None, size) for name, (metric, size) in means.items()]
    split = hot_team_features(
        flagged.filter(F.col("_hot")).drop("_hot"), specs, False, _window_order(history.columns), chunk_rows
    )
    return _output(history, ordinary.unionByName(split, allowMissingColumns=True), list(means))


def add_competition_form(history: DataFrame, window_size: int = 5) -> DataFrame:
    """Win rate and goals over the previous N matches of a team's current stint in one competition.

    A stint is an unbroken run of a team's rows in one ``competition``; it goes on
    across seasons, and a return to an earlier competition starts a new one.  The
    first row of a stint has nulls.  Stints are numbered and averaged within the
    one shuffle by team.
    """
    validate_window_size(window_size, "add_competition_form")
    require_columns(history, (*FORM_REQUIRED, "competition"), "add_competition_form")
    team_w = _team_window(history.columns)
    moved = ~F.col("competition").eqNullSafe(F.lag("competition").over(team_w))
    out = _by_team(history).withColumn("_moved", moved.cast("int"))
    out = out.withColumn("_stint", F.sum("_moved").over(team_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    stint_w = Window.partitionBy("team", _SPREAD, "_stint").orderBy(*_window_order(history.columns))
    means = {f.name: _named(_prior_mean(f.metric, stint_w, window_size)) for f in FEATURES if f.group == "form"}
    return _output(history, out.withColumns(means), list(means))


SPAN_HALF_LIVES = 500


def add_decayed_form(history: DataFrame, half_life_days: float = 90) -> DataFrame:
    """``decayed_<metric>``: means over a team's earlier matches, of which each counts half as much every ``half_life_days``.

    Matches at the same kickoff don't count, nor do rows without a date, which get
    nulls.  Weights that grow with time turn the decaying sums into running ones.  So
    that they never overflow, time is cut into spans of 500 half-lives: a row reads its
    own span up to its kickoff and the whole span before; what is older weighs nothing.
    """
    require_columns(history, FORM_REQUIRED + EXTENDED_REQUIRED, "add_decayed_form")
    age = utc_micros(F.col("date")) / F.lit(half_life_days * MICROS_PER_DAY)
    out = _by_team(history).withColumn("_span", F.floor(age / SPAN_HALF_LIVES)).withColumn("_age", age - F.col("_span") * SPAN_HALF_LIVES)
    own = Window.partitionBy("team", _SPREAD, "_span").orderBy(utc_micros(F.col("date"))).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("team", _SPREAD).orderBy("_span").rangeBetween(-1, -1)

    def decayed(value: Column) -> Column:
        grown = F.sum(value * F.pow(F.lit(2.0), F.col("_age")))
        older = F.sum(value * F.pow(F.lit(2.0), F.col("_age") - SPAN_HALF_LIVES))
        return F.coalesce(grown.over(own), F.lit(0.0)) + F.coalesce(older.over(before), F.lit(0.0))

    weight = decayed(F.lit(1.0))
    metrics = dict.fromkeys(f.metric for f in FEATURES)
    means = {f"decayed_{m}": F.when(F.col("date").isNotNull(), _named(F.try_divide(decayed(F.col(m)), weight))) for m in metrics}
    return _output(history, out.withColumns(means), list(means))


PLAYED = "_played"


def add_form_of_upcoming(rows: DataFrame, window_size: int = 5, with_played: bool = False) -> DataFrame:
    """The rolling features and days of rest of the rows that are still to be played, and only these rows.

    ``rows`` is a team history in which the rows to come lack a score.  Each of them
    gets what it would have if it alone had been played: it sees its team's played
    rows before it, and no row sees it.  So a team's next fixtures all show the form
    as it stands after the last match.

    Every played row first takes down its team's form after it; the rows to come
    then read the latest of these.  All windows share the one shuffle by team.

    ``with_played`` returns the played rows too, with the features that
    ``add_team_features`` gives them.  Rows without outcomes get them after the shuffle.
    """
    validate_window_size(window_size, "add_form_of_upcoming")
    bare = not set(OUTCOME_COLUMNS) & set(rows.columns)
    required = [c for c in dict.fromkeys(FORM_REQUIRED + EXTENDED_REQUIRED) if not bare or c not in OUTCOME_COLUMNS]
    require_columns(rows, required, "add_form_of_upcoming")
    order = _window_order(rows.columns)
    played = F.col(PLAYED)
    seen = Window.partitionBy("team", _SPREAD, PLAYED).orderBy(*order)
    venue_seen = Window.partitionBy("team", _SPREAD, PLAYED, "is_home").orderBy(*order)
    earlier = Window.partitionBy("team", _SPREAD).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    so_far = seen.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after, cols = {}, {}
    for f in FEATURES:
        frame = (seen if f.venue is None else venue_seen).rowsBetween(1 - window_size, 0)
        here = played if f.venue is None else played & (F.col("is_home") == f.venue)
        after[f"_after_{f.name}"] = F.when(here, F.avg(f.metric).over(frame))
        latest = F.last(f"_after_{f.name}", ignorenulls=True).over(earlier)
        if f.venue is not None:  # the other venue's form is carried as it stood before the latest match there
            after[f"_before_{f.name}"] = F.when(here, _prior_mean(f.metric, venue_seen, window_size))
            latest = F.when(F.col("is_home") == f.venue, latest).otherwise(F.last(f"_before_{f.name}", ignorenulls=True).over(earlier))
        if with_played:
            own = _prior_mean(f.metric, seen, window_size) if f.venue is None else F.last(f"_before_{f.name}", ignorenulls=True).over(so_far)
            latest = F.when(played, own).otherwise(latest)
        cols[f.name] = _named(latest)
    elapsed = utc_micros(F.col("date")) - F.last(F.when(played, utc_micros(F.col("date"))), ignorenulls=True).over(earlier)
    cols["days_rest"] = _named(F.floor(elapsed / MICROS_PER_DAY)).cast("long")
    flagged = rows.withColumn(PLAYED, F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull())
    dealt = with_outcomes(_by_team(flagged)) if bare else _by_team(flagged)
    out = dealt.withColumns(after).withColumns(cols)
    return _output(rows, out if with_played else out.where(~played), list(cols))
