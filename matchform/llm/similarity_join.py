"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join follows chosen paths.  A set is represented by ``TOKENS`` smallest
hashes, of which two sets share a part equal to their similarity.  From a root,
each node of a path picks a few of these tokens at random; sets go on together
where they share a picked token.  Unlike sets part soon, like ones stay together
in most runs.  Buckets with few sets are compared; larger ones are split once
more, up to ``DEPTH`` times.  Runs are repeated until the wanted recall.

Sets that look alike in a bucket, directly or over others, are one group.  Within
a group every two whole sets are compared, so no link between its texts is lost.
Only each set's number of links and its class leave a comparison, never the
pairs, of which a group of near copies has very many.  Large buckets and groups
are cut into blocks, and every two blocks meet in a task of their own.

Documents with equal sets are one node of the join.  Texts under five words have
one shingle.  Null and empty texts have none and stay alone.  Other columns are
ignored; repeated rows are one class.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.components import connected_components
from matchform.llm.shingles import mix, run_hashes
from matchform.session import checkpointed

SHINGLE_WORDS = 5
TOKENS = 128
DEPTH = 3
SMALL_BUCKET = 200
CHUNK = 5000  # sketches in a block of a bucket
BLOCK = 1000  # whole sets in a block of a group
BLOCK_BYTES = 32 << 20
COLUMNS = 4096  # shingles that are counted at a time
_SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes; case and white space don't matter."""
    words = (text or "").lower().encode().split()
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, len(words)))) if words else np.zeros(0, np.uint64)


def set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def smallest_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """``TOKENS`` numbers for each set, which must not be empty."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    every = np.concatenate(sets)
    found = [np.minimum.reduceat(every * seed, starts) >> np.uint64(32) for seed in _SEEDS]
    return np.stack(found, axis=1).astype(np.uint32)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, node, sketch``: the key of each document's set and its smallest hashes; null without words."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(t.as_py()) for t in part.column(1)]
                full = [s for s in sets if len(s)]
                rows = iter(smallest_hashes(full) if full else ())
                keys = [set_key(s) if len(s) else None for s in sets]
                hashes = [next(rows).tobytes() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(keys, pa.binary()), pa.array(hashes, pa.binary())], ["doc_id", "node", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, node binary, sketch binary")


def runs_needed(similarity: float, recall: float) -> int:
    """Runs until two sets of this similarity have met, at ``recall``, even if every bucket is split to the last depth."""
    lost = 0.0
    for _ in range(DEPTH):  # each of them shares one picked token on average, at random
        lost = math.exp(lost - 1)
    return math.ceil(math.log(1 - recall) / math.log(lost))


def _paths(nodes: DataFrame, similarity: float) -> DataFrame:
    """One step from the paths of each node (``node, sketch, paths``) to the next: ``node, path``."""
    limit = np.uint64(2**64 / (similarity * TOKENS))
    numbers = np.arange(TOKENS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, TOKENS).astype(np.uint64)
            lists = batch.column(2)
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            paths = lists.flatten().to_numpy().astype(np.int64).view(np.uint64)
            for at in range(0, len(paths), 20_000):
                here, path = row[at : at + 20_000], paths[at : at + 20_000]
                each, token = np.nonzero(mix(path[:, None] + numbers) < limit)
                following = mix(mix(path[each] ^ numbers[token]) + tokens[here[each], token])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(here[each])), pa.array(following.view(np.int64))], ["node", "path"])

    return nodes.select("node", "sketch", "paths").mapInArrow(step, "node binary, path long")


def connected(size: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``size`` members the first one it is connected to; ``linked(i, others)`` tells which are linked to i."""
    root, left = np.arange(size), np.arange(size)
    while len(left):
        first, left = left[0], left[1:]
        todo = [first]
        while todo and len(left):
            near = linked(todo.pop(), left)
            root[left[near]] = first
            todo += left[near].tolist()
            left = left[~near]
    return root


def similar_sets(sets: list[np.ndarray], split: int, similarity: float) -> np.ndarray:
    """Which sets are similar, as a matrix: those before ``split`` to those after it, or all to all if it is 0."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    shingles, row = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, row = shingles[order], row[order]
    column = np.cumsum(np.append(False, shingles[1:] != shingles[:-1]))
    shared = np.bincount(column) > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    above, beside = (slice(0, split), slice(split, n)) if split else (slice(0, n), slice(0, n))
    both = np.zeros((len(sizes[above]), len(sizes[beside])), np.float32)
    for low in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        has = np.zeros((n, column[b - 1] - low + 1), np.float32)
        has[row[a:b], column[a:b] - low] = 1
        both += has[above] @ has[beside].T
    like = both >= similarity * (sizes[above, None] + sizes[beside] - both)
    if not split:
        np.fill_diagonal(like, False)
        return like
    every = np.zeros((n, n), bool)
    every[above, beside], every[beside, above] = like, like.T
    return every


def _in_blocks(rows: DataFrame, compare: Callable[[list[bytes], int], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Compare the nodes of each key of ``rows`` (``key, node, value, blocks``), every two blocks in a task of their own.

    ``compare`` gets the values and the place where the second block begins, 0
    for a block with itself.  It gives for each value a connected one, and its
    number of links, which become ``a, b, n``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[tuple[bytes, bytes, int]] = []

        def ready() -> pa.RecordBatch:
            a, b, n = zip(*found, strict=True) if found else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array(n, pa.int64())], ["a", "b", "n"])

        for (_, i, j), pair in groupby(each, itemgetter(0, 1, 2)):
            _, _, _, own, nodes, values = zip(*pair, strict=True)
            split = own.count(i) if i < j else 0
            if len(nodes) == 1 or i < j and split in (0, len(nodes)):
                continue
            root, n = compare(values, split)
            found += [(nodes[k], nodes[root[k]], int(n[k])) for k in np.flatnonzero((root != np.arange(len(nodes))) | (n > 0))]
            if len(found) > 10_000:
                yield ready()
                found = []
        yield ready()

    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.struct(F.least("own", x).alias("i"), F.greatest("own", x).alias("j")))
    met = rows.withColumn("own", own).withColumn("pair", F.explode(pairs)).select("key", "pair.i", "pair.j", "own", "node", "value")
    return met.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "own").mapInArrow(run, "a binary, b binary, n long")


def likely_links(nodes: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``a, b``: connects all nodes that met in a bucket with sketches about as similar as wanted."""
    runs = [int(x) for x in mix(np.arange(1, 1 + runs_needed(similarity, recall), dtype=np.uint64)).view(np.int64)]
    leaves: DataFrame | None = None
    todo = nodes.withColumn("paths", F.array(*map(F.lit, runs)))
    for depth in range(1, DEPTH + 1):
        paths = checkpointed(_paths(todo, similarity))
        sizes = paths.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        met = checkpointed(paths.join(sizes, "path"))
        done = met if depth == DEPTH else met.where(F.col("size") <= SMALL_BUCKET)
        leaves = done if leaves is None else leaves.unionByName(done)
        large = met.where(F.col("size") > SMALL_BUCKET)
        if depth == DEPTH or large.isEmpty():
            break
        todo = large.groupBy("node").agg(F.collect_list("path").alias("paths")).join(nodes, "node")
    least = similarity - 4.5 * math.sqrt(similarity * (1 - similarity) / TOKENS)

    def compare(sketches: list[bytes], split: int) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.frombuffer(b"".join(sketches), np.uint32).reshape(-1, TOKENS)
        return connected(len(tokens), lambda i, others: (tokens[others] == tokens[i]).mean(axis=1) >= least), np.zeros(len(tokens), np.int64)

    blocks = F.ceil(F.col("size") / CHUNK).cast("int")
    rows = leaves.select(F.col("path").alias("key"), "node", blocks.alias("blocks")).join(nodes, "node").withColumnRenamed("sketch", "value")
    return _in_blocks(rows, compare).select("a", "b").distinct()


def checked_links(docs: DataFrame, members: DataFrame, likely: DataFrame, similarity: float) -> DataFrame:
    """``a, b, n``: nodes that are similar to others, a node each is connected to, and how many they are similar to.

    A node has a row for each block in which it has links.  Groups of nodes that
    ``likely`` connects are compared in full, by their whole sets.
    """
    groups = connected_components(likely)
    groups = checkpointed(groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct()))
    texts = members.join(groups, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "value"])

    sets = docs.join(texts, "doc_id", "left_semi").select("text").mapInArrow(read, "node binary, value binary").dropDuplicates(["node"])
    sets = checkpointed(sets.join(groups.withColumnRenamed("root", "key"), "node"))
    needed = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.octet_length("value")) / BLOCK_BYTES)).cast("int")
    large = sets.groupBy("key").agg(needed.alias("blocks")).where("blocks > 1")

    def compare(values: list[bytes], split: int) -> tuple[np.ndarray, np.ndarray]:
        like = similar_sets([np.frombuffer(v, np.uint64) for v in values], split, similarity)
        return connected(len(like), lambda i, others: like[i, others]), like.sum(axis=1)

    return _in_blocks(sets.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))), compare)


def join_similar(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """``doc_id, class_id, n_links`` for every document.

    ``class_id`` is the smallest ``doc_id`` that is reached over links.  ``n_links``
    counts the different texts that the document's text is linked to.
    """
    read = checkpointed(sketches(docs))
    members = read.select("doc_id", "node")
    nodes = checkpointed(read.where("node is not null").groupBy("node").agg(F.first("sketch").alias("sketch")))
    links = checkpointed(checked_links(docs, members, checkpointed(likely_links(nodes, similarity, recall)), similarity))
    roots = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
    least = members.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    known = least.join(roots, "node", "left").join(counts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = known.groupBy("root").agg(F.min("least").alias("class_id"))
    known = known.join(ids, "root").select("node", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return members.join(known, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def without_similar(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """``docs`` with one document of each class of similar ones, that with the smallest ``doc_id``; all columns stay.

    Rows that repeat an id are one document.  Rows without an id all stay.
    """
    classes = join_similar(docs.where("doc_id is not null"), similarity, recall)
    first = checkpointed(classes.where("doc_id = class_id").select(F.col("doc_id").alias("_first_of_class")).distinct())
    kept = docs.join(first, F.col("doc_id") == F.col("_first_of_class"), "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))
