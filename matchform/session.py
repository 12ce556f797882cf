"""Session set-up and the shared checkpoint folder.

The jobs never depend on the session time zone: kickoffs are parsed with an
explicit zone and calendar fields are derived from epoch microseconds.  The
helper still pins UTC so that timestamps display as stored.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "matchform",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with UTC, ANSI mode and adaptive execution; ``conf`` overrides the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """True when the session runs in one JVM (``local`` master)."""
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder used to cut lineage, taken from the session.

    ``spark.checkpoint.dir`` names a folder shared by the cluster.  When it is
    unset, a local session gets a fresh temporary folder; a cluster session
    fails, because a machine-local folder would not survive losing an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchform-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries in this block delete their shuffle files as they end.

    Otherwise these stay until the driver next collects garbage, so that the disks
    hold the shuffles of every earlier step of a job.
    """
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


_tables_written: list[str] = []


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the checkpoint folder and return a frame reading it.

    This cuts the lineage: later actions, and recovery from a lost executor,
    start from the written files rather than recomputing the plan.  Parquet
    rather than an RDD checkpoint, so later reads are columnar and read only
    the columns they need.
    """
    spark = df.sparkSession
    folder = ensure_checkpoint_dir(spark).rstrip("/") + f"/tables/{uuid.uuid4().hex}"
    _tables_written.append(folder)
    with shuffles_dropped(spark):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def remove_checkpointed(spark: SparkSession) -> int:
    """Delete the tables that ``checkpointed`` has written in this process; return how many there were.

    Call it between jobs: frames that still read these tables fail afterwards.
    """
    from matchform.sources.sinks import delete_folder

    folders = [_tables_written.pop() for _ in range(len(_tables_written))]
    for folder in folders:
        delete_folder(spark, folder)
    return len(folders)


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """``df``, written once, and marked for a broadcast join if it has no more than ``most_rows`` rows."""
    written = checkpointed(df)
    return F.broadcast(written) if written.count() <= most_rows else written
