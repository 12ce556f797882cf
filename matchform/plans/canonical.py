"""From archived season files to the unified raw table and the canonical match table.

::

    season files -> coerced union -> unified raw table (sorted by kickoff, file, row)
                                  -> canonical table (ids, seasons, labels; sorted by season, kickoff, teams)

Everything up to the sorted writes is narrow: a filter and projections over
one scan, with no shuffle.  The only shuffles are the range partitioning of the
final sorts and the aggregations of the checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.calendar import infer_season as season_of
from matchform.functions.identity import stable_match_id as match_id_of
from matchform.functions.outcome import result_label
from matchform.functions.parsing import coerce_goals as goals_of
from matchform.functions.parsing import coerce_strings as strings_of
from matchform.functions.parsing import coerce_utc as utc_of
from matchform.operators.checks import duplicate_keys as duplicate_key_rows
from matchform.operators.checks import fail_where, require_columns
from matchform.operators.ordering import raw_order as raw_order_keys
from matchform.operators.ordering import with_positions
from matchform.schemas import CANONICAL_COLUMNS, RAW_COLUMNS, RAW_MATCH_COLUMNS
from matchform.sources.season_files import list_season_files, read_season_files, season_file_rows
from matchform.sources.sinks import child_path, publish_table, scratch_root
from matchform.sources.tables import read_fixture_table

FILE_KEY = ("source_file", "row_in_file")


def conform_schema(df: DataFrame, columns=RAW_COLUMNS, types: dict | None = None) -> DataFrame:
    """Project onto ``columns`` in that order: extras dropped, absent ones added as nulls.

    ``types`` gives the type of an absent column (text by default).
    """
    present = set(df.columns)
    kinds = types or {}
    return df.select(
        *[F.col(c) if c in present else F.lit(None).cast(kinds.get(c, "string")).alias(c) for c in columns]
    )


def coerce_raw(df: DataFrame) -> DataFrame:
    """Coerce raw match columns: kickoff to a UTC instant (leniently), goals to whole numbers, text kept."""
    require_columns(df, RAW_MATCH_COLUMNS, "coerce_raw")
    schema = df.schema
    cols = {
        "date": utc_of(F.col("date"), schema["date"].dataType),
        "home_team": strings_of(F.col("home_team")),
        "away_team": strings_of(F.col("away_team")),
        "home_goals": goals_of(F.col("home_goals"), schema["home_goals"].dataType),
        "away_goals": goals_of(F.col("away_goals"), schema["away_goals"].dataType),
    }
    for extra in ("pull_timestamp", "data_source"):
        if extra in df.columns:
            cols[extra] = strings_of(F.col(extra))
    return df.withColumns(cols)


def season_union(archive: DataFrame) -> DataFrame:
    """Rows of all season files, coerced, with the file and row each came from; nothing sorted."""
    require_columns(archive, FILE_KEY + RAW_COLUMNS, "season_union")
    rows = coerce_raw(season_file_rows(archive))
    return rows.select(*FILE_KEY, *RAW_COLUMNS)


def canonical_from_raw(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The canonical columns from coerced raw rows, after those in ``keep``; no row is removed or merged."""
    require_columns(raw, RAW_MATCH_COLUMNS, "canonical_from_raw")
    date = F.col("date")
    home = strings_of(F.col("home_team"), null_as_empty=True)
    away = strings_of(F.col("away_team"), null_as_empty=True)
    out = raw.select(
        *keep,
        match_id_of(date, F.col("home_team"), F.col("away_team")).alias("match_id"),
        date.alias("date"),
        season_of(date).alias("season"),
        home.alias("home_team"),
        away.alias("away_team"),
        F.col("home_goals").cast("long").alias("home_goals"),
        F.col("away_goals").cast("long").alias("away_goals"),
        result_label(F.col("home_goals"), F.col("away_goals")).alias("result"),
    )
    return out.select(*keep, *CANONICAL_COLUMNS)


def audit_unified(table: DataFrame) -> DataFrame:
    """One row about a written unified table: row count, null dates, exact columns, passed.

    A null date fails the check that dates ascend, so ``passed`` needs none.
    """
    columns_ok = tuple(table.columns) == RAW_COLUMNS
    counts = table.agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.count_if(F.col("date").isNull()) if "date" in table.columns else F.lit(0)).cast("long").alias("null_dates"),
    )
    return counts.select(
        "row_count",
        "null_dates",
        F.lit(columns_ok).alias("columns_ok"),
        (F.lit(columns_ok) & (F.col("null_dates") == 0)).alias("passed"),
    )


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """The unified raw table's five match columns, coerced again (a no-op on a well-formed table).

    A missing table raises ``FileNotFoundError``; one lacking a column raises
    ``ValueError`` naming them.
    """
    from matchform.sources.sinks import path_exists

    if not path_exists(spark, path):
        raise FileNotFoundError(f"unified raw table not found: {path}")
    table = spark.read.parquet(path)
    require_columns(table, RAW_MATCH_COLUMNS, "read_raw_table")
    return coerce_raw(table.select(*RAW_MATCH_COLUMNS)).select(*RAW_MATCH_COLUMNS)


def write_unified(union: DataFrame, path: str) -> DataFrame:
    """Publish the unified table sorted by kickoff, file and row, audit it and return it read back.

    A written table with other columns or another number of rows than ``union``
    fails.  Null dates are allowed; ``audit_unified`` counts them.
    """
    publish_table(union.select(*FILE_KEY, *RAW_COLUMNS).orderBy(*raw_order_keys()).select(*RAW_COLUMNS), path)
    table = union.sparkSession.read.parquet(path)
    audit, expected = audit_unified(table).first(), union.count()
    if not audit["columns_ok"] or audit["row_count"] != expected:
        raise RuntimeError(f"{path}: {audit['row_count']} rows of {table.columns}, expected {expected} of {list(RAW_COLUMNS)}")
    return table


def unify_season_folder(spark: SparkSession, root: str, path: str) -> DataFrame:
    """From a folder of season files, whose goal columns may differ in type, to the audited unified table at ``path``."""
    return write_unified(coerce_raw(read_season_files(spark, list_season_files(spark, root))), path)


CANONICAL_SORT = ("season", "date", "home_team", "away_team")


def _canonical_keys() -> list[Column]:
    """The canonical order, told from the raw columns, so that a sort moves no others."""
    names = [strings_of(F.col(c), null_as_empty=True) for c in ("home_team", "away_team")]
    goals = [F.col(c).cast("long") for c in ("home_goals", "away_goals")]
    return [c.asc_nulls_last() for c in (season_of(F.col("date")), F.col("date"), *names, *goals)]


def sorted_canonical(raw: DataFrame) -> DataFrame:
    """The canonical rows of ``raw`` in the canonical table's order.

    The sort keys are cheap (season, kickoff, names), so the rows are sorted
    first and the SHA-1 ids and labels are computed after the sort.  A range
    sort evaluates its input twice (once to sample boundaries), and this keeps
    the hashing out of the sampling pass.
    """
    require_columns(raw, RAW_MATCH_COLUMNS, "sorted_canonical")
    return canonical_from_raw(raw.select(*RAW_MATCH_COLUMNS).orderBy(*_canonical_keys()[: len(CANONICAL_SORT)]))


def write_canonical(raw: DataFrame, path: str) -> DataFrame:
    """Publish the canonical table of ``raw`` sorted by season, kickoff and teams; return it read back."""
    publish_table(sorted_canonical(raw), path)
    return raw.sparkSession.read.parquet(path)


# Jobs over a stored season_rows archive table ---------------------------------------------------


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_fixture_table(spark, tables_dir, "season_rows")


def _union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_union(_archive(spark, tables_dir))


def season_files_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The season files a unify run reads, in path order, with their row counts."""
    files = (
        season_file_rows(_archive(spark, tables_dir))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    numbered = with_positions(files, [F.col("source_file").asc()])
    return numbered.select("position", "source_file", "rows")


def season_union_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All season files' rows, coerced, with their file and row."""
    return _union(spark, tables_dir)


def conform_schema_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived row projected onto the seven raw columns."""
    return conform_schema(_archive(spark, tables_dir))


def coerce_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived kickoff text with its lenient UTC parse."""
    archive = _archive(spark, tables_dir)
    return archive.select(
        *FILE_KEY, F.col("date").alias("date_text"), utc_of(F.col("date"), archive.schema["date"].dataType).alias("date")
    )


def coerce_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived goal text as a nullable whole number."""
    archive = _archive(spark, tables_dir)
    return archive.select(
        *FILE_KEY,
        goals_of(F.col("home_goals"), archive.schema["home_goals"].dataType).alias("home_goals"),
        goals_of(F.col("away_goals"), archive.schema["away_goals"].dataType).alias("away_goals"),
    )


def coerce_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived team name as the canonical table stores it."""
    return _archive(spark, tables_dir).select(
        *FILE_KEY,
        strings_of(F.col("home_team"), null_as_empty=True).alias("home_team"),
        strings_of(F.col("away_team"), null_as_empty=True).alias("away_team"),
    )


def raw_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unified row's place in the unified table's order."""
    numbered = with_positions(_union(spark, tables_dir), raw_order_keys())
    return numbered.select("position", "source_file", "row_in_file", "date")


def infer_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unified row's season start year."""
    return _union(spark, tables_dir).select(*FILE_KEY, "date", season_of(F.col("date")).alias("season"))


def stable_match_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unified row's fixture id."""
    union = _union(spark, tables_dir)
    return union.select(
        *FILE_KEY, match_id_of(F.col("date"), F.col("home_team"), F.col("away_team")).alias("match_id")
    )


def _canonical_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical_from_raw(_union(spark, tables_dir))


def canonical_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the canonical table from the archive; return it as written."""
    root = scratch_root(spark, "canonical")
    return write_canonical(_union(spark, tables_dir), child_path(root, "matches_canonical"))


def canonical_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each canonical row's place in the canonical order.

    Rows are numbered on their cheap sort keys and the fixture id is hashed
    afterwards, so the sort's sampling pass does not hash every row.
    """
    numbered = with_positions(_union(spark, tables_dir).select(*RAW_MATCH_COLUMNS), _canonical_keys())
    rows = canonical_from_raw(numbered, keep=("position",))
    return rows.select("position", "match_id", "season", "date", "home_team", "away_team", "home_goals", "away_goals")


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixture keys held by more than one canonical row."""
    return duplicate_key_rows(_canonical_rows(spark, tables_dir))


def _unified(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    path = child_path(scratch_root(spark, "unified"), "matches_all")
    return write_unified(_union(spark, tables_dir), path), path


def unify_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the unified raw table from all season files; return it as written."""
    table, _ = _unified(spark, tables_dir)
    return table


def unified_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of a freshly written unified table."""
    table, _ = _unified(spark, tables_dir)
    return audit_unified(table)


def raw_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five match columns of a freshly written unified table, read back."""
    _, path = _unified(spark, tables_dir)
    return read_raw_table(spark, path)


def season_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the archive's season files as one raw season table per competition and season.

    The season comes from the file name (``matches_<season>.parquet``); files of
    regional divisions that share a competition code go to the same table.
    Returns the stored rows.
    """
    from matchform.sources.season_store import read_season_store, write_season_tables

    archive = _archive(spark, tables_dir)
    rows = coerce_raw(season_file_rows(archive)).withColumn(
        "season", F.regexp_extract(F.substring_index(F.col("source_file"), "/", -1), r"^matches_([0-9]+)\.parquet$", 1)
    )
    rows = rows.withColumn("season", F.when(F.col("season") != "", F.col("season").cast("long")))
    rows = fail_where(rows, F.col("season").isNull(), F.concat(F.lit("no season in file name: "), F.col("source_file")))
    store = child_path(scratch_root(spark, "archive-seasons"), "raw")
    write_season_tables(rows, store, rows.select("competition", "season"))
    return read_season_store(spark, store)
