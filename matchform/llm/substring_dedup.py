"""Remove passages that a document shares with an earlier one.

A window is ``window`` consecutive words.  A word goes if a window that covers it
also stands in a document with a smaller id.

Windows are compared by hashes.  Consecutive windows that share their smallest
hash of ``KEY_WORDS`` words travel together under that hash, so equal windows
always meet, and only a few hundredths of the rows are moved that single windows
would need.  Most groups under one key are compared where they arrive.  A key with
more than ``GROUP_ROWS`` rows, such as a notice in a third of all documents, is
taken apart into its windows, of which Spark finds the smallest id for each.  They
too are only equal if both key and hash are.

Inputs: null and empty texts have no words.  Ids name texts: rows that repeat an id
are one document.  Rows without an id stay whole.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.shingles import run_hashes
from matchform.session import checkpointed

KEY_WORDS = 10
HASH_BYTES = 6  # beside the key's eight
GROUP_ROWS = 20_000


def keyed_windows(text: str, window: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """For each stretch of windows with one key: the key, the first window's place, and the windows' hashes."""
    words = text.encode().split()  # at the six ASCII white-space characters
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), []
    hashes = run_hashes(words, window)
    parts = run_hashes(words, min(KEY_WORDS, window))
    keys = np.lib.stride_tricks.sliding_window_view(parts, len(parts) - len(hashes) + 1).min(axis=1)
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    raw = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
    ends = np.append(starts[1:], len(keys))
    return keys[starts].view(np.int64), starts, [raw[a * HASH_BYTES : b * HASH_BYTES] for a, b in zip(starts, ends, strict=True)]


def _unpacked(hashes: list[bytes]) -> np.ndarray:
    wide = np.zeros((sum(map(len, hashes)) // HASH_BYTES, 8), np.uint8)
    wide[:, :HASH_BYTES] = np.frombuffer(b"".join(hashes), np.uint8).reshape(-1, HASH_BYTES)
    return wide.view("<u8").ravel()


def seen_before(docs: np.ndarray, starts: np.ndarray, hashes: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of rows ordered by document, the stretches of windows that an earlier document has: row, start, count."""
    sizes = np.array([len(h) // HASH_BYTES for h in hashes])
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[row]
    _, first, same = np.unique(_unpacked(hashes), return_index=True, return_inverse=True)
    again = np.flatnonzero(docs[row[first]][same] != docs[row])
    if not len(again):
        return again, again, again
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(again) > 1) | (np.diff(row[again]) > 0)]))
    return row[again[begins]], place[again[begins]], np.diff(np.append(begins, len(again)))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, start, windows``: stretches of windows of a document that one with a smaller id has too."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                found = [keyed_windows(t.as_py() or "", window) for t in part.column(1)]
                rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([f[0] for f in found])), part.column(0).take(pa.array(rows)),
                     pa.array(np.concatenate([f[1] for f in found]).astype(np.int32)), pa.array([h for f in found for h in f[2]], pa.binary())],
                    ["key", "doc_id", "start", "hashes"],
                )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with ``hash`` are single windows that are still to be compared."""
        names = ["doc_id", "start", "windows", "key", "hash"]
        waiting: pa.Table | None = None  # the rows of the last key, which may go on
        large = None  # a key that is being taken apart

        def apart(rows: pa.Table) -> pa.RecordBatch:
            hashes = rows["hashes"].to_pylist()
            sizes = np.array([len(h) // HASH_BYTES for h in hashes])
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + rows["start"].to_numpy()[row]
            ids = rows["doc_id"].combine_chunks().take(pa.array(row))
            keys = rows["key"].combine_chunks().take(pa.array(row))
            return pa.RecordBatch.from_arrays([ids, pa.array(place.astype(np.int32)), pa.array(np.ones(len(row), np.int32)), keys, pa.array(_unpacked(hashes).astype(np.int64))], names)

        def resolved(rows: pa.Table, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
            edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            ids, starts, hashes = rows["doc_id"].combine_chunks(), rows["start"].to_numpy(), rows["hashes"]
            documents = ids.dictionary_encode().indices.to_numpy()
            several = np.flatnonzero(np.diff(edges) > 1)
            found = []
            for a, b in zip(edges[several], edges[several + 1], strict=True):
                if documents[a] != documents[b - 1]:
                    row, start, count = seen_before(documents[a:b], starts[a:b], hashes.slice(a, b - a).to_pylist())
                    found.append((row + a, start, count))
            if found:
                row, start, count = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), *[pa.nulls(len(row), pa.int64())] * 2], names)

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            if waiting is not None:
                rows = pa.concat_tables([waiting, rows])
            keys = rows["key"].to_numpy()
            if large is not None:
                more = int(np.searchsorted(keys, large, side="right"))
                if more:
                    yield apart(rows.slice(0, more))
                rows, keys = rows.slice(more), keys[more:]
            waiting = None
            if not len(keys):
                continue
            large = None
            last = int(np.searchsorted(keys, keys[-1]))
            yield from resolved(rows.slice(0, last), keys[:last]) if last else ()
            if len(keys) - last > GROUP_ROWS:
                large = keys[-1]
                yield apart(rows.slice(last))
            else:
                waiting = rows.slice(last)
        if waiting is not None:
            yield from resolved(waiting, waiting["key"].to_numpy())

    keyed = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(split, f"key long, doc_id {id_type}, start int, hashes binary")
    met = keyed.repartition("key").sortWithinPartitions("key", "doc_id", "start")
    found = checkpointed(met.mapInArrow(compare, f"doc_id {id_type}, start int, windows int, key long, hash long"))
    single = found.where("hash is not null")
    first = single.groupBy("key", "hash").agg(F.min("doc_id").alias("first"))
    later = single.join(first, ["key", "hash"]).where("first < doc_id")
    return found.where("hash is null").unionByName(later.select(*found.columns)).drop("key", "hash")


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` of every document; ``text`` is the kept words joined by spaces."""
    spans = repeated_windows(docs, window).groupBy(F.col("doc_id").alias("span_id"))
    spans = spans.agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))
    joined = docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("span_id"), "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, starts, windows in zip(*batch.columns[1:], strict=True):
                words = (text.as_py() or "").encode().split()
                gone = 0
                if starts.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    start = starts.values.to_numpy()
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + windows.values.to_numpy() + window - 1, -1)
                    keep = np.cumsum(edges)[:-1] == 0
                    gone = len(words) - int(keep.sum())
                    words = [words[i] for i in np.flatnonzero(keep)]
                counts.append(len(words) + gone)
                removed.append(gone)
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string"
    return joined.select("doc_id", "text", "starts", "windows").mapInArrow(cut, schema)
