"""Show which season files look unlike the others before they spoil the unified table.

Every file is summed up once: how many of its rows have each number of goals, each
hour of kickoff and each season, and how many lack a date or a score.  These counts
are stored, so a new file is compared with all others without reading them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.calendar import MICROS_PER_DAY, infer_season, utc_micros
from matchform.operators.checks import require_columns
from matchform.plans.canonical import season_union
from matchform.sources.sinks import child_path, path_exists, scratch_root
from matchform.sources.tables import read_fixture_table

SUMMARY = "source_file string, kind string, value long, n long"


def summarise_files(rows: DataFrame) -> DataFrame:
    """``source_file, kind, value, n`` of coerced season rows: counts by goals, kickoff hour and season, and of gaps."""
    require_columns(rows, ("source_file", "date", "home_goals", "away_goals"), "summarise_files")
    date, goals = F.col("date"), F.col("home_goals") + F.col("away_goals")
    hour = F.floor(F.pmod(utc_micros(date), F.lit(MICROS_PER_DAY)) / (MICROS_PER_DAY // 24))

    def counted(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.cast("long").alias("value"))

    facts = F.array(counted("goals", goals), counted("hour", hour), counted("season", infer_season(date)))
    return rows.select("source_file", F.inline(facts)).groupBy("source_file", "kind", "value").agg(F.count("*").alias("n"))


def add_summaries(rows: DataFrame, path: str) -> DataFrame:
    """Store the summaries of those files in ``rows`` that ``path`` has none of yet; return all that are stored."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        rows = rows.join(spark.read.schema(SUMMARY).parquet(path).select("source_file").distinct(), "source_file", "left_anti")
    summarise_files(rows).write.mode("append").parquet(path)
    return spark.read.schema(SUMMARY).parquet(path)


def _drift(summaries: DataFrame, kind: str) -> DataFrame:
    """Half the summed differences between a file's shares of each value and those of all other files."""
    own = summaries.where((F.col("kind") == kind) & F.col("value").isNotNull())
    values = own.groupBy("value").agg(F.sum("n").alias("all_n"))
    sizes = own.groupBy("source_file").agg(F.sum("n").alias("size"))
    total = own.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total")).scalar()
    share = F.col("n") / F.col("size")
    others = F.try_divide(F.col("all_n") - F.col("n"), total - F.col("size"))
    # Values that the file lacks add the others' whole share of them.
    drift = (F.sum(F.abs(share - others)) + 1 - F.sum(others)) / 2
    return own.join(values, "value").join(sizes, "source_file").groupBy("source_file").agg(drift.alias(f"{kind}_drift"))


def file_drift(summaries: DataFrame) -> DataFrame:
    """One row per file: its rows, the shares that lack a date or score or lie in another season than the file's name says, and its drifts.

    A drift of 0 means that goals or kickoff hours are spread as in the other files, 1
    that they have nothing in common.  What lacks rows on either side is null.
    """

    def n(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    named = F.regexp_extract("source_file", r"(?:^|/)matches_([0-9]+)\.parquet$", 1).try_cast("long")
    season, rows, missing = F.col("kind") == "season", n(F.col("kind") == "season"), F.col("value").isNull()
    counts = summaries.withColumn("named", named).groupBy("source_file", "named").agg(
        rows.alias("row_count"),
        (n(season & missing) / rows).alias("undated_share"),
        (n((F.col("kind") == "goals") & missing) / rows).alias("unscored_share"),
        F.try_divide(n(season & (F.col("value") != F.col("named"))), n(season & ~missing)).alias("off_season_share"),
    )
    shares = counts.withColumn("off_season_share", F.when(F.col("named").isNotNull(), F.col("off_season_share"))).drop("named")
    found = shares.join(_drift(summaries, "goals"), "source_file", "left").join(_drift(summaries, "hour"), "source_file", "left")
    return found.withColumnRenamed("hour_drift", "kickoff_drift")


def season_file_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum up all archived season files and compare each with the others."""
    rows = season_union(read_fixture_table(spark, tables_dir, "season_rows"))
    return file_drift(add_summaries(rows, child_path(scratch_root(spark, "file-drift"), "summaries")))
