"""Pre-match features from the scores that were known before each kickoff.

A season is pulled several times, and later pulls correct scores and add late ones.
Features built from today's scores would know things that nobody knew at the time.
Here every score counts only while its pull was the newest one of its season.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.functions.identity import stable_match_id
from matchform.operators.checks import require_columns
from matchform.operators.history import team_history
from matchform.operators.widen import pair_sides
from matchform.plans.features import DEFAULT_WINDOW
from matchform.plans.ingest import flatten_matches, raw_rows
from matchform.schemas import DEFAULT_DAYS_REST, FEATURES, MATCH_FEATURE_COLUMNS, ROLLING_COLUMNS, SIDE_VALUES
from matchform.session import checkpointed
from matchform.sources.tables import read_fixture_table

SEASON = ("competition", "season")
METRICS = tuple(dict.fromkeys(f.metric for f in FEATURES))


def pulled_fixtures(docs: DataFrame) -> DataFrame:
    """Every pull's fixtures with the time ``known_from`` which they were the newest, and ``known_until`` the next pull.

    Documents of one pull count once, the greatest ``doc_id`` standing for them.
    Fixtures without a date or a club's name, and those listed twice in a pull, are
    left out.
    """
    require_columns(docs, ("doc_id", *SEASON, "pulled_at", "matches"), "pulled_fixtures")
    pulls = docs.groupBy(*SEASON, "pulled_at").agg(F.max("doc_id").alias("pull"))
    following = Window.partitionBy(*SEASON).orderBy("pulled_at")
    pulls = pulls.select("pull", F.col("pulled_at").alias("known_from"), F.lead("pulled_at").over(following).alias("known_until"))
    rows = raw_rows(flatten_matches(docs, keep=("doc_id", *SEASON)))
    rows = rows.where("date is not null and home_team <> '' and away_team <> ''")
    rows = rows.withColumn("match_id", stable_match_id(F.col("date"), F.col("home_team"), F.col("away_team")))
    values = ["date", "home_team", "away_team", "home_goals", "away_goals"]
    once = rows.groupBy("doc_id", *SEASON, "match_id").agg(F.count("*").alias("listed"), *[F.first(c).alias(c) for c in values])
    return once.where("listed = 1").join(pulls, F.col("doc_id") == F.col("pull")).drop("doc_id", "pull", "listed")


class KnownMatches:
    """A team's matches by venue, in order, as far as they are known at one time."""

    def __init__(self) -> None:
        self.at = {0: [], 1: []}

    def change(self, match: tuple, venue: int, known: bool) -> None:
        if known:
            insort(self.at[venue], match)
        else:
            del self.at[venue][bisect_left(self.at[venue], match)]

    def features(self, kickoff, venue: int, size: int) -> list:
        """The rolling features of a match at ``venue``, then the kickoff of the team's match before it."""
        latest = {}
        for v, matches in self.at.items():
            end = bisect_left(matches, (kickoff,))
            latest[v] = matches[max(end - size - 1, 0) : end]
        before = sorted(latest[0][-size:] + latest[1][-size:])[-size:]
        # The other venue's form is the one before the team's latest match there.
        form = {venue: latest[venue][-size:], 1 - venue: latest[1 - venue][:-1][-size:]}
        found = []
        for f in FEATURES:
            values = [match[-1][f.metric] for match in (before if f.venue is None else form[f.venue])]
            found.append(sum(values) / len(values) if values else None)
        return [*found, before[-1][0] if before else None]


def add_features_as_known(fixtures: DataFrame, facts: DataFrame, window_size: int = DEFAULT_WINDOW) -> DataFrame:
    """The team rows ``fixtures`` with their form from those ``facts`` that were known before their kickoff.

    Each team's rows stream through one task in time order: a fact enters when it
    becomes known and leaves when the next pull replaces it.  So the work grows with
    the number of rows, not with pairs of fixtures and facts.
    """
    key = ("match_id", *SEASON, "is_home", "team", "opponent", "date")

    def events(rows: DataFrame, at: Column, kind: int) -> DataFrame:
        return rows.select(*key, *METRICS, at.alias("at"), F.lit(kind).alias("kind"))

    # At one time, kickoffs come first: they don't see what becomes known just then.
    asked = events(fixtures, F.col("date"), 0)
    ends, starts = events(facts.where("known_until is not null"), F.col("known_until"), 1), events(facts, F.col("known_from"), 2)
    ordered = asked.unionByName(ends).unionByName(starts).repartition("team").sortWithinPartitions("team", "at", "kind")

    def replay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        team, known = None, KnownMatches()
        for batch in batches:
            asked, found = [], []
            for place, row in enumerate(batch.to_pylist()):
                if row["team"] != team:
                    team, known = row["team"], KnownMatches()
                if row["kind"]:
                    match = (row["date"], row["match_id"], row["competition"], row["season"], Metrics(row))
                    known.change(match, row["is_home"], row["kind"] == 2)
                else:
                    asked.append(place)
                    found.append(known.features(row["date"], row["is_home"], window_size))
            columns = list(zip(*found)) if found else [[]] * (len(ROLLING_COLUMNS) + 1)
            kinds = [pa.float64()] * len(ROLLING_COLUMNS) + [batch.schema.field("date").type]
            rows = batch.select(list(key)).take(pa.array(asked, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, columns, kinds)], [*key, *ROLLING_COLUMNS, "previous"])

    types = {c: asked.schema[c].dataType.simpleString() for c in key}
    schema = ", ".join([f"{c} {t}" for c, t in types.items()] + [f"{c} double" for c in ROLLING_COLUMNS] + ["previous timestamp"])
    found = ordered.mapInArrow(replay, schema)
    days = F.floor((F.unix_micros("date") - F.unix_micros("previous")) / (86_400 * 1_000_000))
    return found.withColumn("days_rest", days).drop("previous")


class Metrics(dict):
    """A match's values, which never decide its order."""

    def __lt__(self, other: dict) -> bool:
        return False


def build_features_as_known(docs: DataFrame, window_size: int = DEFAULT_WINDOW) -> DataFrame:
    """One feature row per fixture of every season's last pull, from scores pulled before its kickoff.

    Rolling values stay null where nothing was known.  A pull made at or after a
    kickoff never changes that fixture's features.
    """
    fixtures = checkpointed(pulled_fixtures(docs))
    facts = team_history(fixtures, unplayed="drop", keep=[*SEASON, "known_from", "known_until"])
    asked = team_history(fixtures.where("known_until is null"), unplayed="zero", keep=SEASON)
    rows = add_features_as_known(asked, facts, window_size)
    rows = rows.withColumn("is_new_team", F.col("days_rest").isNull().cast("long"))
    rows = rows.withColumn("days_rest", F.coalesce("days_rest", F.lit(DEFAULT_DAYS_REST).cast("long")))
    paired = pair_sides(rows, SIDE_VALUES, "build_features_as_known", keep=SEASON)
    return paired.select(*SEASON, *MATCH_FEATURE_COLUMNS)


def features_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every fixture in ``payloads`` as they stood before its kickoff."""
    return build_features_as_known(read_fixture_table(spark, tables_dir, "payloads"))
