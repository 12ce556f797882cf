"""Archived season files: which files count, and reading them.

A season file is named ``matches_<season>.parquet``.  The same folders may hold
a stale unified copy ``matches_all.parquet`` and hidden partial copies such as
``.matches_2019.parquet.tmp``; neither counts.

Two forms are supported.  ``season_file_rows`` selects the rows of season
files from an archive table that records each row's ``source_file`` and
``row_in_file``.  ``read_season_files`` reads real Parquet files under a root
folder, one scan per distinct file schema, so files whose goal columns are
text and files whose goal columns are integers can be unified.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.operators.checks import fail_if_empty
from matchform.schemas import RAW_COLUMNS

SEASON_FILE_GLOB = "matches_*.parquet"
UNIFIED_FILE_NAME = "matches_all.parquet"


def is_season_file_name(name: str) -> bool:
    """True for a file name that a unify run reads."""
    return (
        not name.startswith(".")
        and name != UNIFIED_FILE_NAME
        and fnmatch.fnmatchcase(name, SEASON_FILE_GLOB)
    )


def is_season_file(path: Column) -> Column:
    """The same rule as ``is_season_file_name``, on a column of relative or absolute paths."""
    name = F.substring_index(path, "/", -1)
    return (
        name.startswith("matches_")
        & name.endswith(".parquet")
        & (F.length(name) >= len("matches_.parquet"))
        & (name != F.lit(UNIFIED_FILE_NAME))
    )


def season_file_rows(archive: DataFrame) -> DataFrame:
    """Rows of season files in an archive table; the action fails when there are none."""
    rows = archive.filter(is_season_file(F.col("source_file")))
    return fail_if_empty(rows, "no season files found")


def list_season_files(spark: SparkSession, root: str) -> list[str]:
    """Season file paths under ``root`` (recursively), sorted by byte order.

    Raises ``FileNotFoundError`` when there is none.  Listing is file-system
    metadata on the driver; no data is read.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        raise FileNotFoundError(f"no such folder: {root}")
    found: list[str] = []
    pending = [base]
    while pending:
        folder = pending.pop()
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith(".") or name.startswith("_"):
                continue
            if status.isDirectory() and not name.endswith(".parquet"):
                pending.append(status.getPath())
            elif is_season_file_name(name):
                found.append(status.getPath().toString())
    if not found:
        raise FileNotFoundError(f"no season files under {root}")
    return sorted(found, key=lambda p: p.encode("utf-8"))


NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"


def file_types(spark: SparkSession, paths: Sequence[str]) -> dict[str, dict[str, str]]:
    """The types of each Parquet file's columns, read in one job; only names and types reach the driver."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        for batch in batches:
            schemas = [pq.read_schema(pa.BufferReader(content.as_buffer())) for content in batch.column(1)]
            types = pa.array([[(f.name, str(f.type)) for f in schema] for schema in schemas], pa.map_(pa.string(), pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), types], ["path", "types"])

    files = spark.read.format("binaryFile").load(list(paths)).select("path", "content")
    return {r["path"]: r["types"] for r in files.mapInArrow(read, "path string, types map<string,string>").collect()}


def _kickoff(dtype) -> Column:
    if isinstance(dtype, T.IntegralType):
        # Epoch nanoseconds (a nanosecond timestamp read as a number), truncated to microseconds.
        return F.timestamp_micros(F.floor(F.col("date") / 1000).cast("long")).alias("date")
    return F.col("date")


def read_season_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The rows of the given season files with ``source_file`` and ``row_in_file``, all columns as read.

    Files are grouped by schema and each group is one scan, so the union has one
    branch per distinct schema rather than one per file.  Nanosecond kickoffs
    are truncated to microseconds.  Every file must have
    the seven raw columns; a file lacking any fails with ``ValueError`` naming
    the file and the columns.  Columns beyond the seven are dropped.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, types in sorted(file_types(spark, paths).items()):
        missing = [c for c in RAW_COLUMNS if c not in types]
        if missing:
            path = next(p for p in [*paths, path] if path == p or path.startswith(f"{p}/"))  # a season file may be a folder of parts
            raise ValueError(f"{path}: missing columns {missing}")
        if types["date"].startswith("timestamp[ns"):
            # Only files that would otherwise fail to load are affected.  It stays on, as the scans read it when they run.
            spark.conf.set(NANOS_AS_LONG, "true")
        groups.setdefault(tuple(types[c] for c in RAW_COLUMNS), []).append(path)
    frames = []
    for group in groups.values():
        scan = spark.read.parquet(*group)
        cols = []
        for c in RAW_COLUMNS:
            if c == "date":
                cols.append(_kickoff(scan.schema["date"].dataType))
            elif c in ("home_goals", "away_goals"):
                cols.append(F.col(c).cast("string"))
            else:
                cols.append(F.col(c))
        frames.append(
            scan.select(
                F.col("_metadata.file_path").alias("source_file"),
                F.col("_metadata.row_index").alias("row_in_file"),
                *cols,
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=False)
    return out
