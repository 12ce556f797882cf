"""Pack tokenised documents into sequences of a fixed length, with as little padding as possible.

The packing is planned on the histogram of lengths, not on the documents: the
best-fit rule is applied to whole counts of equal lengths, which gives at most a
few tens of thousands of planned slots however large the corpus is.  Every piece
then takes its slot by joining on its rank among the pieces of its length.

Inputs: a null text is an empty text, which holds only the closing id.  An empty
table gives an empty result.  Repeated rows are packed as often as they occur.
Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import bisect
import json
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchform.session import checkpointed

#: How byte-level BPE vocabularies of this family cut a text before merging.
WORD_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

PLAN_SCHEMA = "length int, first_rank long, pieces long, first_sequence long, per_sequence long, first_offset int"


def read_tokenizer(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes and special tokens of a byte-level BPE vocabulary in tokenizers' JSON format."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # The format writes printable bytes as themselves and the others, in order, from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}, special


def piece_lengths(tokens: int, limit: int) -> list[int]:
    """Lengths of a document's pieces: one, or a first shorter piece and then full ones."""
    first = tokens % limit
    return ([first] if first else []) + [limit] * (tokens // limit)


def encoded_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Every document's pieces: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``."""
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    id_type = docs.schema["doc_id"].dataType
    schema = f"doc_id {id_type.simpleString()}, piece int, start long, length int, ids_crc32 long"
    schema += ", ids array<int>" if with_ids else ""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks, special = vocabulary.value
        encoder = tiktoken.Encoding("packing", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        for batch in batches:
            rows, crcs, starts, lengths, pieces, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                start = 0
                for piece, length in enumerate(piece_lengths(len(tokens), max_tokens)):
                    part = tokens[start : start + length]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(length)
                    crcs.append(zlib.crc32(part.tobytes()))
                    if with_ids:
                        ids.append(part.astype(np.int32))
                    start += length
            columns = [
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array(pieces, pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array(lengths, pa.int32()),
                pa.array(crcs, pa.int64()),
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def plan_slots(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths; rows as in ``PLAN_SCHEMA``.

    A group is a run of consecutive sequences with the same free room.  Each
    length, from the longest down, goes to the group with the least room that
    holds it, as many times as it fits, then to the next; what is left opens new
    sequences.  This is what best fit does piece by piece: a sequence that has
    just taken a piece has the least room of all that still hold the next one.
    Each visit leaves a group less than half its room, and each length splits at
    most two groups, so the plan has at most about ``6 * limit * log2(limit)`` rows.
    """
    rooms: list[int] = []  # sorted, with the groups of each room below
    groups: dict[int, list[tuple[int, int]]] = {}
    plan, opened = [], 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in groups:
                bisect.insort(rooms, room)
                groups[room] = []
            groups[room].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            else:
                room, first, n = limit, opened, -(-left // (limit // length))
                opened += n
            fit = room // length
            full = min(n, left // fit)
            if full:
                plan.append((length, rank, full * fit, first, fit, limit - room))
                leave(room - fit * length, first, full)
                rank, left = rank + full * fit, left - full * fit
            if full < n and left:  # the last, partly filled sequence
                plan.append((length, rank, left, first + full, left, limit - room))
                leave(room - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(room, first + full, n - full)
    return plan


def ranked_within_length(pieces: DataFrame, buckets: int) -> DataFrame:
    """Adds ``rank``, counting from 0 among pieces of equal length.

    A length can hold a large share of all pieces, so each length is dealt over
    ``buckets``: ranks within a bucket, plus the sizes of the buckets before it.
    """
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").count()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32", "start")
    return (
        dealt.withColumn("place", F.row_number().over(within))
        .join(sizes, ["length", "bucket"])
        .withColumn("rank", F.col("before") + F.col("place") - 1)
        .drop("bucket", "place", "before")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Where every piece of every document goes: ``sequence_id`` and ``offset`` beside the piece.

    Only documents longer than ``max_tokens`` are cut.  ``with_ids`` adds each
    piece's token ids, from which the sequences are put together by ``offset``.
    """
    spark: SparkSession = docs.sparkSession
    pieces = checkpointed(encoded_pieces(docs, tokenizer_path, max_tokens, end_id, with_ids))
    # At most max_tokens rows, whatever the corpus.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_slots(counts, max_tokens), PLAN_SCHEMA).withColumnRenamed("length", "slot_length")
    ranked = ranked_within_length(pieces, int(spark.conf.get("spark.sql.shuffle.partitions")))
    since = F.col("rank") - F.col("first_rank")
    slot = (F.col("length") == F.col("slot_length")) & (since >= 0) & (since < F.col("pieces"))
    return ranked.join(F.broadcast(plan), slot).select(
        "doc_id",
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        "ids_crc32",
        (F.col("first_sequence") + F.floor(since / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + since % F.col("per_sequence") * F.col("length")).alias("offset"),
        *(["ids"] if with_ids else []),
    )


def default_tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
