"""Find and remove passages of benchmarks in training documents.

A window is ``window`` consecutive words of a benchmark item, or the whole item
if it is shorter.  Any place where a window occurs in a document holds, for half
the window's words, a block that starts at a multiple of the block's length.
So only the hashes of these blocks are looked up in the hash set of benchmark
blocks, which is broadcast after its size has been checked.  In the documents
with a known block, the words of the windows around it are then compared.

Documents are told apart by hashes of their texts, on which alone the hits depend.

Inputs: null and empty texts have no words and no hits.  Repeated rows each get
their own result, and rows that share an id, or have none, never answer for each
other.  An empty benchmark hits nothing.  Items without an id count for the words
they hit, but can't be listed.  Other columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.words import plain_words, text_key
from matchform.session import broadcast_if_small, checkpointed

#: So many hashes, of 8 bytes each, are broadcast at most; more are joined by a shuffle.
BROADCAST_HASHES = 4_000_000
BLOCK = "struct<length:int,at:int,hash:bigint,near:array<string>>"
WORD_AND_GAP = r"(?:^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)?[0-9A-Za-z\x{80}-\x{10FFFF}]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def block_length(window: int) -> int:
    """The longest blocks of which one, at a multiple of its length, lies in any ``window`` words."""
    return (window + 1) // 2


def _starts(last: Column, step: int = 1) -> Column:
    """0, step, 2 * step ... up to ``last``; none if it is negative."""
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def _gram(words: Column, start: Column, length: int) -> Column:
    return F.slice(words, start + 1, F.lit(length))


def document_blocks(words: Column, window: int) -> Column:
    """Every block of a document that can lie in a window: ``length, at, hash, near``.

    ``near`` holds all words of the windows that would hold the block.
    """
    size = block_length(window)

    def block(at: Column) -> Column:
        near = F.slice(words, F.greatest(at + size - window, F.lit(0)) + 1, F.least(at + window, F.size(words)) - F.greatest(at + size - window, F.lit(0)))
        return F.struct(F.lit(window).alias("length"), at.alias("at"), F.xxhash64(F.lit(window), _gram(words, at, size)).alias("hash"), near.alias("near"))

    return F.transform(_starts(F.size(words) - size, size), block).cast(f"array<{BLOCK}>")


def window_blocks(words: Column, window: int) -> Column:
    """The hashes of all blocks in a benchmark window."""
    size = block_length(window)
    return F.transform(F.sequence(F.lit(0), F.lit(window - size)), lambda at: F.xxhash64(F.lit(window), _gram(words, at, size)))


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows: ``length, window`` (words joined by spaces) and the ``items`` that have it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), plain_words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    starts = F.explode(F.sequence(F.lit(0), F.size("words") - F.col("length"))).alias("start")
    return (
        items.select("item", "words", "length", starts)
        .select("item", "length", F.array_join(F.expr("slice(words, start + 1, length)"), " ").alias("window"))
        .groupBy("length", "window")
        .agg(F.collect_set("item").alias("items"))
    )


def known_blocks(windows: DataFrame, lengths: list[int], limit: int) -> DataFrame:
    """``known``: the hashes of all blocks of benchmark windows, to be broadcast if there are no more than ``limit``."""
    pieces = F.split("window", " ")
    each = [windows.where(F.col("length") == n).select(F.explode(window_blocks(pieces, n)).alias("known")) for n in lengths]
    return broadcast_if_small(reduce(DataFrame.unionByName, each).distinct(), limit)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, broadcast_hashes: int = BROADCAST_HASHES) -> DataFrame:
    """A row per document: ``doc_id, text_key, n_words`` and ``hits``, an array of ``start, length, items``; words count from 0."""
    windows = checkpointed(benchmark_windows(benchmark, window))
    lengths = [r[0] for r in windows.select("length").distinct().collect()]  # at most ``window`` values
    key, words = text_key(F.col("text")).alias("text_key"), plain_words(F.col("text")).alias("words")
    no_hits = F.array().cast("array<struct<start:int,length:int,items:array<string>>>")
    texts = docs.select("doc_id", key, "text", words)
    if not lengths:
        return texts.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), no_hits.alias("hits"))
    known = known_blocks(windows, lengths, broadcast_hashes)
    hashes = F.concat(*(F.transform(document_blocks(F.col("words"), n), lambda b: b["hash"]) for n in lengths))
    read = checkpointed(texts.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), hashes.alias("hashes")))
    near = read.select("text_key", F.explode("hashes").alias("known")).join(known, "known", "left_semi").select("text_key").distinct()
    near = broadcast_if_small(near, broadcast_hashes // 4)  # a text's key takes more room than a hash

    blocks = F.concat(*(document_blocks(F.col("words"), n) for n in lengths))
    found = texts.join(near, "text_key", "left_semi").select("text_key", F.inline(blocks)).join(known, F.col("hash") == F.col("known"), "left_semi")
    first = F.greatest(F.col("at") + F.expr("div(length + 1, 2)").cast("int") - F.col("length"), F.lit(0))
    around = F.transform(
        _starts(F.size("near") - F.col("length")),
        lambda i: F.struct((first + i).alias("start"), F.array_join(F.slice("near", i + 1, F.col("length")), " ").alias("window")),
    )
    places = found.select("text_key", "length", F.inline(around)).join(windows, ["length", "window"])
    hits = places.groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("start", "length", "items"))).alias("hits"))
    hits = broadcast_if_small(hits, broadcast_hashes // 40)  # these rows hold lists
    return read.drop("hashes").join(hits, "text_key", "left").select("doc_id", "text_key", "n_words", F.coalesce("hits", no_hits).alias("hits"))


def hit_words(hits: Column) -> Column:
    """The distinct places of the words that ``hits`` cover."""
    return F.array_distinct(F.flatten(F.transform(hits, lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))))


def remove_benchmark_documents(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those in which a benchmark window occurs; all columns and other rows stay."""
    hits = benchmark_hits(docs, benchmark, window).where(F.size("hits") > 0)
    bad = hits.select(F.col("text_key").alias("_hit_text_key")).distinct()
    return docs.join(bad, text_key(docs["text"]) == bad["_hit_text_key"], "left_anti")


def remove_benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, text`` with the words that benchmark windows cover cut out of the texts."""
    hits = benchmark_hits(docs, benchmark, window).where(F.size("hits") > 0)
    hits = hits.groupBy("text_key").agg(hit_words(F.first("hits")).alias("gone"))
    parts = F.regexp_extract_all(F.col("text"), F.lit(WORD_AND_GAP), F.lit(0))
    kept = F.array_join(F.filter(parts, lambda _, i: ~F.array_contains("gone", i)), "")
    docs = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    return docs.join(hits, "text_key", "left").select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"))
