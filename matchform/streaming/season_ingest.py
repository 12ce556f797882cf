"""Ingest landed feed documents as a stream into the raw season store.

Each micro-batch is a set of newly landed files.  ``foreachBatch`` applies
them with ``refresh_seasons``: a season takes the rows of its newest pull, a
file landing late with an older pull never replaces a newer one, and a file
landing twice counts once.  The stream's checkpoint records which files were
read, and the store's applied log records which documents were applied, so a
restart neither loses nor repeats a file; re-running a batch after a failure
re-applies the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchform.plans.ingest import DATA_SOURCE, refresh_seasons
from matchform.sources.payloads import parse_body, parse_landed_texts, pull_instant_from_path, path_field

LANDING_RECORD_DDL = "doc_id bigint, path string, landed_at timestamp, body string"


def landing_records_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landing records (``doc_id, path, landed_at, body``) from Parquet files in ``folder``.

    Files are taken in arrival order; ``files_per_batch`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(LANDING_RECORD_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def landed_files_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed JSON files under ``root``, one document per file, as payload documents."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    files = reader.load(root)
    path = F.col("_metadata.file_path")
    return files.select(
        F.xxhash64(path).alias("doc_id"),
        path_field(path, "competition").alias("competition"),
        path_field(path, "season").try_cast("long").alias("season"),
        pull_instant_from_path(path).alias("pulled_at"),
        parse_body(F.col("value")).alias("matches"),
    )


def start_season_ingest(
    documents: DataFrame,
    store: str,
    checkpoint_location: str,
    *,
    data_source: str = DATA_SOURCE,
    available_now: bool = False,
) -> StreamingQuery:
    """Start applying a stream of documents (or landing records) to the season store.

    ``available_now`` processes what has landed and stops, as a scheduled run would.
    """
    if "body" in documents.columns:
        documents = parse_landed_texts(documents)

    def apply(batch: DataFrame, batch_id: int) -> None:
        refresh_seasons(batch, store, data_source=data_source)

    writer = documents.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
