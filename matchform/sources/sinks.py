"""Writing tables so that a failed write keeps the previous data.

Spark's save modes do not give that on their own: plain ``overwrite`` loses the
old table when the job fails, and dynamic partition overwrite keeps old rows
when a season's new input is empty.  Here a table is written to a hidden
staging folder beside its target, and only a complete write is swapped in.
The replaced version is kept beside the target as ``.<name>.replaced-<id>``
(hidden from Spark's readers); pruning old versions is left to the caller.

The swap is two renames through Hadoop's FileSystem API, so it works on HDFS
and local disks.  It is not atomic for concurrent readers, and on object stores
a rename is a copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchform.session import shuffles_dropped


class _Fs:
    """Thin access to the Hadoop FileSystem of a path, through the JVM gateway."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self.path = jvm.org.apache.hadoop.fs.Path(path)
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self.path.getFileSystem(conf)

    def sibling(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.path.getParent(), name)

    def exists(self, p=None) -> bool:
        return bool(self.fs.exists(p or self.path))

    def rename(self, src, dst) -> None:
        if not self.fs.rename(src, dst):
            raise OSError(f"cannot rename {src.toString()} to {dst.toString()}")

    def delete(self, p) -> None:
        self.fs.delete(p, True)

    def mkdirs(self, p=None) -> None:
        self.fs.mkdirs(p or self.path)

    def copy(self, src, dst) -> None:
        conf = self.fs.getConf()
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(self.fs, src, self.fs, dst, False, conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    return _Fs(spark, path).exists()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file or folder."""
    folder = _Fs(spark, path)
    return int(folder.fs.getContentSummary(folder.path).getLength())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made."""
    folder = _Fs(spark, path)
    folder.delete(folder.path)


def child_path(parent: str, *names: str) -> str:
    """Join path parts with ``/``, which every Hadoop file system accepts."""
    return "/".join([parent.rstrip("/"), *names])


def publish_table(
    df: DataFrame,
    path: str,
    *,
    overwrite: bool = True,
    sort_by: Sequence | None = None,
) -> str:
    """Write ``df`` as Parquet at ``path``, replacing an existing table only once the new one is complete.

    ``overwrite=False`` refuses to replace an existing table with
    ``FileExistsError``.  ``sort_by`` writes the table in that global order.
    On failure the staging folder is removed and the previous table stays.
    """
    spark = df.sparkSession
    target = _Fs(spark, path)
    if target.exists() and not overwrite:
        raise FileExistsError(f"table exists and overwrite is off: {path}")
    name = target.path.getName()
    run = uuid.uuid4().hex
    staging = target.sibling(f".{name}.staging-{run}")
    out = df.orderBy(*sort_by) if sort_by else df
    try:
        with shuffles_dropped(spark):
            out.write.mode("errorifexists").parquet(staging.toString())
    except BaseException:
        if target.exists(staging):
            target.delete(staging)
        raise
    _swap_in(target, staging, run)
    return path


def _swap_in(target: _Fs, staging, run: str) -> None:
    parent = target.path.getParent()
    if parent is not None and not target.exists(parent):
        target.mkdirs(parent)
    previous = target.sibling(f".{target.path.getName()}.replaced-{run}")
    had_previous = target.exists()
    if had_previous:
        target.rename(target.path, previous)
    try:
        target.rename(staging, target.path)
    except BaseException:
        if had_previous and not target.exists():
            target.rename(previous, target.path)
        raise


def publish_empty_table(spark: SparkSession, schema, path: str, *, overwrite: bool = True) -> str:
    """Publish a table with no rows, so a season whose new pull lists nothing is still replaced."""
    return publish_table(spark.createDataFrame([], schema), path, overwrite=overwrite)


def scratch_root(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's output tables, under the session's checkpoint folder."""
    from matchform.session import ensure_checkpoint_dir

    root = child_path(ensure_checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")
    _Fs(spark, root).mkdirs()
    return root
