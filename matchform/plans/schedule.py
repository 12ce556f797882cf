"""What the fixture list says about a match before its kickoff: how busy both clubs were, and where they stand.

``schedule_load`` counts each side's matches of the last days.  ``table_positions``
replays every league season in kickoff order.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.functions.calendar import MICROS_PER_DAY, infer_season, utc_micros
from matchform.functions.identity import club_key
from matchform.functions.parsing import parse_date_strict
from matchform.operators.checks import require_columns
from matchform.schemas import MATCH_COLUMNS
from matchform.sources.tables import read_fixture_table


def schedule_load(matches: DataFrame, days: Sequence[int] = (14, 28)) -> DataFrame:
    """How many matches each side played in the last ``days`` before every kickoff, one column per side and period.

    Every fixture gets a row, played or not.  Only played fixtures with an earlier
    kickoff count, the one exactly so many days ago too.  A missing date or team
    gives nulls.  Matches are first counted per team and kickoff, so the windows
    read one row for each.
    """
    require_columns(matches, MATCH_COLUMNS, "schedule_load")
    date = parse_date_strict(F.col("date"), matches.schema["date"].dataType)
    played = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    fixtures = matches.select("match_id", date.alias("date"), "home_team", "away_team", played.alias("played"))
    other = ~F.col("home_team").eqNullSafe(F.col("away_team"))  # one fixture never counts twice for a team
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("played").cast("int").alias("counts")),
        F.struct(F.col("away_team").alias("team"), (F.col("played") & other).cast("int").alias("counts")),
    )
    kickoffs = fixtures.select("date", F.inline(sides)).where("date is not null and team is not null")
    kickoffs = kickoffs.groupBy("team", "date").agg(F.sum("counts").alias("counts"))
    by_time = Window.partitionBy("team").orderBy(utc_micros(F.col("date")))
    loads = {f"matches_{n}d": F.coalesce(F.sum("counts").over(by_time.rangeBetween(-n * MICROS_PER_DAY, -1)), F.lit(0)) for n in days}
    loads = kickoffs.withColumns(loads)

    def of(side: str) -> DataFrame:
        return loads.select(F.col("team").alias(f"{side}_team"), "date", *[F.col(f"matches_{n}d").alias(f"{side}_matches_{n}d") for n in days])

    found = fixtures.join(of("home"), ["home_team", "date"], "left").join(of("away"), ["away_team", "date"], "left")
    return found.select("match_id", "date", *[f"{side}_matches_{n}d" for side in ("home", "away") for n in days])


class Standings:
    """The table of one league season as results come in.  A club's standing is its points, goal difference and goals."""

    def __init__(self, clubs: int):
        self.of: dict[str, tuple[int, int, int]] = {}
        self.ordered = [(0, 0, 0)] * clubs

    def place(self, club: str) -> tuple[int, int]:
        """The club's position, shared by equal ones, and its points."""
        standing = self.of.get(club, (0, 0, 0))
        return 1 + len(self.ordered) - bisect_right(self.ordered, standing), standing[0]

    def add(self, club: str, scored: int, conceded: int) -> None:
        old = self.of.get(club, (0, 0, 0))
        points = 3 if scored > conceded else int(scored == conceded)
        new = (old[0] + points, old[1] + scored - conceded, old[2] + scored)
        self.of[club] = new
        del self.ordered[bisect_right(self.ordered, old) - 1]
        insort(self.ordered, new)


POSITION_COLUMNS = ("home_position", "away_position", "home_points", "away_points")


def table_positions(matches: DataFrame) -> DataFrame:
    """Both clubs' league position and points just before every kickoff, one row per fixture, played or not.

    A season's table holds all clubs that have a fixture in it.  Only results of
    earlier kickoffs count, so fixtures at the same time never see each other.
    Fixtures without a date or without two different named clubs are left out.
    Each season's rows stream through one task in kickoff order, which keeps no
    more than the standings.
    """
    require_columns(matches, (*MATCH_COLUMNS, "competition"), "table_positions")
    date = parse_date_strict(F.col("date"), matches.schema["date"].dataType)
    clubs = [club_key(F.col(c)).alias(c) for c in ("home_team", "away_team")]
    dated = matches.where("date is not null")  # as text, since a filter on the parsed date would parse it again
    rows = dated.select("match_id", "competition", date.alias("date"), *clubs, "home_goals", "away_goals")
    names = F.array_distinct(F.array_remove(F.array_compact(F.array("home_team", "away_team")), ""))
    rows = rows.where(F.size(names) == 2)
    rows = rows.withColumn("season", infer_season(F.col("date")))
    season = ["competition", "season"]
    sizes = rows.select(*season, F.explode(F.array("home_team", "away_team")).alias("club")).groupBy(*season).agg(F.count_distinct("club").alias("clubs"))
    keys = [f"{c}_key" for c in season]
    sizes = sizes.withColumnsRenamed(dict(zip(season, keys)))
    rows = rows.join(sizes, F.col("competition").eqNullSafe(F.col(keys[0])) & (F.col("season") == F.col(keys[1]))).drop(*keys)

    def replay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kickoff, standings, results = None, None, Standings(0), []
        for batch in batches:
            found = []
            for row in batch.select(["competition", "season", "date", "home_team", "away_team", "home_goals", "away_goals", "clubs"]).to_pylist():
                if (row["competition"], row["season"]) != current:
                    current, results = (row["competition"], row["season"]), []
                    standings = Standings(row["clubs"])
                elif row["date"] != kickoff:
                    for result in results:
                        standings.add(*result)
                    results = []
                kickoff, home, away = row["date"], row["home_team"], row["away_team"]
                found.append([value for pair in zip(standings.place(home), standings.place(away)) for value in pair])
                if row["home_goals"] is not None and row["away_goals"] is not None:
                    results.append((home, row["home_goals"], row["away_goals"]))
                    results.append((away, row["away_goals"], row["home_goals"]))
            columns = [pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)]
            kept = ["match_id", "competition", "season", "date"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, *POSITION_COLUMNS])

    ordered = rows.repartition(*season).sortWithinPartitions(*season, "date")
    id_type = matches.schema["match_id"].dataType.simpleString()
    schema = f"match_id {id_type}, competition string, season long, date timestamp, " + ", ".join(f"{c} long" for c in POSITION_COLUMNS)
    return ordered.mapInArrow(replay, schema)


# Jobs over a stored results table -------------------------------------------------------------


def schedule_load_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches of both sides of every ``results`` fixture in the 14 and 28 days before it."""
    return schedule_load(read_fixture_table(spark, tables_dir, "results"), (14, 28))


def table_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League positions and points before every ``results`` fixture."""
    return table_positions(read_fixture_table(spark, tables_dir, "results"))
