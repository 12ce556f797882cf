"""A manifest of documents that proves which of them changed: a persistent tree of hashes.

Every document is a leaf.  The leaves of a source ascend by ``doc_id``; every three
consecutive nodes become one, up to the source's root, and the sources' roots
likewise become the root of all.  A changed document makes a new version of the
tree: only the nodes above it are copied, all others are shared.

The trees are built in aligned blocks of 3 ** 6 nodes, each by one small task group.
The blocks' top nodes are the nodes of the next round, so a few rounds cover any
number of documents, and however large a source is, no task holds more than a
block of it.  On the way down every block gets the siblings on its path to the
root, along which its changed leaves' versions go on.

Inputs: nulls are hashed as such, and so is a null source, which comes first.
Repeated rows are leaves of their own, side by side.  An empty table gives an
empty result.  Columns that are not hashed are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.session import checkpointed

FAN_OUT, BLOCK_LEVELS = 3, 6
BLOCK = FAN_OUT**BLOCK_LEVELS
HASHED = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree string, place long, size long, hash string"
PATH = "tree string, place long, path array<struct<left:string,right:string>>"


def digest(text: str) -> str:
    """Lower-case hexadecimal SHA-256 of the text's UTF-8 bytes."""
    return sha256(text.encode()).hexdigest()


def row_digest(values: Sequence[Column]) -> Column:
    """The hash of a row: each value as its number of bytes, a colon and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``place``, from 0 within each ``tree`` in ``order``, and ``size``, the tree's number of nodes."""
    keys = ["tree", *order]
    rows = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = checkpointed(rows.withColumn("row", F.monotonically_increasing_id()))
    part = F.shiftright("row", 33)  # the upper bits of these ids number the partition
    runs = rows.groupBy("tree", part.alias("part")).agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("tree").alias("run_tree"),
        "part",
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("size"),
    )
    placed = rows.join(runs, (F.col("tree") == F.col("run_tree")) & (part == F.col("part")))
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("row", "run_tree", "part", "shift")


def block_levels(hashes: list[str], size: int) -> list[list[str]]:
    """A block's nodes, level by level, up to the block's top or the root of a tree of ``size`` nodes."""
    levels = [hashes]
    while len(levels) <= BLOCK_LEVELS and size > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + FAN_OUT])) for i in range(0, len(below), FAN_OUT)])
        size = -(-size // FAN_OUT)
    return levels


def siblings(levels: list[list[str]], at: int) -> Iterator[dict[str, str]]:
    """On each level below a block's top: the hashes left and right of the node above leaf ``at`` in its run."""
    for nodes in levels[:-1]:
        first = at - at % FAN_OUT
        yield {"left": "".join(nodes[first:at]), "right": "".join(nodes[at + 1 : first + FAN_OUT])}
        at //= FAN_OUT


def copied_path(node: str, path: Sequence[Mapping[str, str]]) -> list[str]:
    """The nodes that a version copies above its new ``node``; it shares their other children."""
    copies = []
    for beside in path:
        node = digest(beside["left"] + node + beside["right"])
        copies.append(node)
    return copies


def _in_order(block: pa.Table) -> pa.Table:
    return block.sort_by("place")


def build_rounds(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (as in ``NODE``) and the tops of their blocks, round by round, up to one node a tree."""

    def top(block: pa.Table) -> pa.Table:
        rows = _in_order(block)
        size, tree, place = (rows[c][0].as_py() for c in ("size", "tree", "place"))
        levels = block_levels(rows["hash"].to_pylist(), size)
        above = {"tree": [tree], "place": [place // BLOCK], "size": [-(-size // BLOCK)], "hash": levels[-1]}
        return pa.table(above, pa.schema([("tree", pa.string()), ("place", pa.int64()), ("size", pa.int64()), ("hash", pa.string())]))

    rounds = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        blocks = rounds[-1].select("tree", "place", "size", "hash").groupBy("tree", F.floor(F.col("place") / BLOCK))
        rounds.append(checkpointed(blocks.applyInArrow(top, NODE)))
        largest = -(-largest // BLOCK)
    return rounds


def paths_down(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The siblings from every node of the last but lowest round up to the root; ``above`` holds those of the trees' roots."""

    def extend(block: pa.Table, upper: pa.Table) -> pa.Table:
        rows, path = _in_order(block), upper["path"][0].as_py()
        levels = block_levels(rows["hash"].to_pylist(), rows["size"][0].as_py())
        paths = [[*siblings(levels, at), *path] for at in range(rows.num_rows)]
        beside = pa.struct([("left", pa.string()), ("right", pa.string())])
        return pa.table([rows["tree"], rows["place"], pa.array(paths, pa.list_(beside))], ["tree", "place", "path"])

    for nodes in reversed(rounds[:-1]):
        blocks = nodes.select("tree", "place", "size", "hash").groupBy("tree", F.floor(F.col("place") / BLOCK))
        above = checkpointed(blocks.cogroup(above.groupBy("tree", "place")).applyInArrow(extend, PATH))
    return above


def verified_manifest(docs: DataFrame, received: Mapping[str, Column], with_versions: bool = False) -> DataFrame:
    """Every document's place in the manifest of ``docs``, and whether its received copy is the same.

    ``received`` gives the columns of the copy that may differ, as expressions over
    ``docs``.  The result has ``doc_id, leaf, subroot, root``, the hash of the
    ``proof`` (all siblings on the way up), the root of the copy's version and
    ``verified``.  ``with_versions`` adds the nodes which that version copies.
    """
    source = F.col("source").cast("string")
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("tree"),  # a null source comes first
        "doc_id",
        row_digest([F.col(c) for c in HASHED]).alias("hash"),
        row_digest([received.get(c, F.col(c)) for c in HASHED]).alias("copy"),
    )
    leaves = checkpointed(numbered(checkpointed(leaves), ["doc_id", "hash", "copy"]))
    rounds = build_rounds(leaves)
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash")
    sources = checkpointed(numbered(subroots, ["source"]))
    upper = build_rounds(sources)
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    places = paths_down(upper, upper[-1].select("tree", "place", no_path.alias("path")))
    above = sources.drop("tree").join(places.drop("tree"), "place").select(F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "path")
    # A round of single nodes has its roots' paths already; the leaves' own round is done below.
    above = paths_down(rounds[1:], above)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", *(["version"] if with_versions else [])]

    def fold(block: pa.Table, upper: pa.Table) -> pa.Table:
        rows, path = _in_order(block), upper["path"][0].as_py()
        hashes, size = rows["hash"].to_pylist(), rows["size"][0].as_py()
        levels = block_levels(hashes, size)
        height = 0  # of the source's tree
        while FAN_OUT**height < size:
            height += 1
        tops = [levels[-1][0], *copied_path(levels[-1][0], path)]
        upper_proof = "".join(s["left"] + s["right"] for s in path)
        proofs, folded, versions = [], [], []
        for at, copy in enumerate(rows["copy"].to_pylist()):
            within = list(siblings(levels, at))
            version = copied_path(copy, [*within, *path])
            proofs.append(digest("".join(s["left"] + s["right"] for s in within) + upper_proof))
            folded.append(version[-1] if version else copy)
            versions.append(version)
        same = [[tops[height - len(levels) + 1]] * len(hashes), [tops[-1]] * len(hashes)]
        found = [rows["doc_id"], rows["hash"], *map(pa.array, [*same, proofs, folded])]
        return pa.table([*found, pa.array(versions, pa.list_(pa.string()))] if with_versions else found, columns)

    schema = f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    blocks = leaves.groupBy("tree", F.floor(F.col("place") / BLOCK))
    result = blocks.cogroup(above.groupBy("tree", "place")).applyInArrow(fold, schema + (", version array<string>" if with_versions else ""))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
