"""Landed feed documents: one JSON document per pull of a competition and season.

Documents land as ``<root>/competition=<code>/season=<year>/pulled_at=<yyyyMMddTHHmmssZ>.json``.
``read_landed_documents`` scans such a tree with a fixed schema; competition
and season are partition columns, so a filter on them prunes folders before
any file is opened.  ``parse_landed_texts`` gives the same frame from a table
that holds each landed file's path and body as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.operators.checks import require_columns
from matchform.schemas import PAYLOAD_BODY_DDL, PAYLOAD_MATCHES_DDL

PAYLOAD_COLUMNS = ("doc_id", "competition", "season", "pulled_at", "matches")

_PULLED_AT = r"pulled_at=([0-9]{8}T[0-9]{6}Z)"


def pull_instant_from_path(path: Column) -> Column:
    """The UTC pull instant encoded in a landing path as ``pulled_at=yyyyMMddTHHmmssZ``."""
    stamp = F.regexp_extract(path, _PULLED_AT, 1)
    iso = F.concat(
        F.substring(stamp, 1, 4), F.lit("-"), F.substring(stamp, 5, 2), F.lit("-"), F.substring(stamp, 7, 2),
        F.lit("T"), F.substring(stamp, 10, 2), F.lit(":"), F.substring(stamp, 12, 2), F.lit(":"),
        F.substring(stamp, 14, 2), F.lit("Z"),
    )
    return F.when(stamp != "", iso.try_cast("timestamp"))


def path_field(path: Column, name: str) -> Column:
    """The value of a ``name=value`` folder in a landing path, or null."""
    value = F.regexp_extract(path, rf"(?:^|/){name}=([^/]+)", 1)
    return F.when(value != "", value)


def parse_body(body: Column) -> Column:
    """The ``matches`` list of a JSON document body, read with the fixed payload schema.

    Fields outside the schema are ignored, a JSON number becomes its text, a
    missing field is null.  A body that is not one valid JSON document fails the
    job: also an empty one, and one with text after the document.
    """
    # As the only element of a list, a body can be neither missing nor followed by anything.
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<struct<{PAYLOAD_BODY_DDL}>>", {"mode": "FAILFAST"})
    one = F.transform(
        F.array(listed),
        lambda docs: F.when(F.size(docs) != 1, F.raise_error(F.lit("landed body is not one JSON document"))).otherwise(F.get(docs, F.lit(0)).getField("matches")),
    )
    return F.get(one, F.lit(0))


def parse_landed_texts(texts: DataFrame) -> DataFrame:
    """Landed files held as ``doc_id, path, body`` rows, as payload documents.

    Competition, season and pull instant come from each path.
    """
    require_columns(texts, ("doc_id", "path", "body"), "parse_landed_texts")
    path = F.col("path")
    return texts.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        path_field(path, "competition").alias("competition"),
        path_field(path, "season").try_cast("long").alias("season"),
        pull_instant_from_path(path).alias("pulled_at"),
        parse_body(F.col("body")).alias("matches"),
    )


def read_landed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scan every landed JSON document under ``root`` with the fixed payload schema.

    Each file is one document and may span lines.  ``doc_id`` is a stable hash
    of the file path.  Malformed JSON fails the job.
    """
    schema = T.StructType(
        [
            T.StructField("matches", T.DataType.fromDDL(PAYLOAD_MATCHES_DDL)),
            T.StructField("competition", T.StringType()),
            T.StructField("season", T.LongType()),
        ]
    )
    docs = (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "false")
        .json(root)
    )
    path = F.col("_metadata.file_path")
    return docs.select(
        F.xxhash64(path).alias("doc_id"),
        F.col("competition"),
        F.col("season"),
        pull_instant_from_path(path).alias("pulled_at"),
        F.col("matches"),
    )
