"""Find the phrases of a corpus whose words stand together far more often than apart.

Every run of up to three words is known by a fingerprint: a polynomial of its bytes,
taken from prefix sums over a whole stretch of text at once.  Tasks count the
fingerprints of their texts, the shuffle adds the counts up, and only phrases that
are frequent enough are read from the texts that the counts point to.

Two phrases may share a fingerprint.  Each count keeps, of all its occurrences, those
with the smallest and the largest value of a second polynomial.  If these two turn
out to be different phrases, both are counted anew by their words.

A run of three words can only be frequent if both pairs in it are.  The frequent
pairs are marked in a table of fixed size, so that rare runs are hardly ever sent.

Words are lower-cased in ASCII; marks of punctuation and line breaks end a phrase.
Inputs: null and empty texts have no words, and a null ``lang`` counts as ``und``.
Repeated rows count as often as they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.operators.ordering import with_positions
from matchform.session import broadcast_if_small, checkpointed

UNKNOWN_LANGUAGE = "und"
LONGEST = 3
#: Characters of text that a task reads at once.  Their arrays take about a hundred times the room.
STRETCH = 1 << 20
#: Bits of the table in which frequent pairs are marked.
MARKS = 1 << 24
#: The first polynomial is taken modulo 2 ** 64, the second one modulo this prime.
PRIME = (1 << 31) - 1
BASE, OTHER_BASE, WORD_BASE, OTHER_WORD_BASE = 0x9E3779B97F4A7C15, 1_000_003, 0xC2B2AE3D27D4EB4F, 48_271

WORD, GAP, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[[0x20, 0x09]] = GAP
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: ``witness`` holds the second polynomial in its upper half and an occurrence's document in the lower one.
COUNTS = "fingerprint long, n long, witness long"
#: A task adds up equal fingerprints among so many before it sends them.
COMBINED = 3_000_000
#: The first places of so many languages are broadcast at most; more are joined by a shuffle.
MOST_LANGUAGES = 100_000


@cache
def powers(base: int, n: int, prime: int = 0) -> np.ndarray:
    """``base`` to the power of 0, 1 ... n - 1, modulo ``prime`` or else 2 ** 64."""
    found = np.ones(1, np.uint64)
    while len(found) < n:
        step = np.uint64(pow(base, len(found), prime or 1 << 64))
        found = np.concatenate([found, found * step % np.uint64(prime) if prime else found * step])
    return found


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def spans_hashed(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int, prime: int = 0) -> np.ndarray:
    """The polynomials of ``values[start:end]``, from one array of prefix sums."""
    size = 1 << max(len(values) - 1, 1).bit_length()  # few different sizes, as the powers are kept
    terms = values * powers(base, size, prime)[: len(values)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms % np.uint64(prime) if prime else terms, dtype=np.uint64)])
    inverse = powers(pow(base, -1, prime or 1 << 64), size, prime)
    found = sums[ends] - sums[starts]
    return found % np.uint64(prime) * inverse[starts] % np.uint64(prime) if prime else found * inverse[starts]


class Stretch:
    """The words of a stretch of text and the fingerprints of their runs."""

    def __init__(self, lang: str, text: bytes, documents: list[tuple[int, int]], final: bool = True):
        """``documents`` are the places at which documents start in ``text``, and their numbers."""
        raw = np.frombuffer(text, np.uint8)
        kinds = KINDS[raw]
        edges = np.flatnonzero(np.diff(kinds == WORD, prepend=False, append=False))
        self.lang, self.text, self.starts, self.ends = lang, text, edges[::2], edges[1::2]
        # Where the text goes on, its last runs are left to the next stretch, which starts with their first word.
        self.stop = len(self.starts) if final else max(len(self.starts) - LONGEST, 0)
        self.piece = np.concatenate([[0], np.cumsum(kinds == BREAK)])[self.starts]
        firsts, numbers = np.array(documents, np.int64).T
        self.document = numbers[np.searchsorted(firsts, self.starts, "right") - 1]
        letters = LOWER[raw].astype(np.uint64) + np.uint64(1)
        self.words = mixed(spans_hashed(letters, self.starts, self.ends, BASE))
        self.others = spans_hashed(letters, self.starts, self.ends, OTHER_BASE, PRIME)
        name = np.frombuffer(lang.encode() + b" ", np.uint8).astype(np.uint64)
        self.seed = mixed(spans_hashed(name, np.array([0]), np.array([len(name)]), BASE))

    def runs(self, size: int) -> np.ndarray:
        """First words of the runs of ``size`` words that no break parts; the run of no words is found once."""
        if size == 0:
            return np.arange(min(self.stop, 1))
        firsts = np.arange(max(min(self.stop, len(self.starts) - size + 1), 0))
        return firsts[self.piece[firsts] == self.piece[firsts + size - 1]]

    def fingerprints(self, firsts: np.ndarray, size: int, bits: int) -> np.ndarray:
        """Of the runs of ``size`` words, different for each language."""
        found = spans_hashed(self.words, firsts, firsts + size, WORD_BASE)
        return (mixed(found + self.seed + np.uint64(size)) >> np.uint64(64 - bits)).astype(np.int64)

    def witnesses(self, firsts: np.ndarray, size: int) -> np.ndarray:
        """The second polynomial of the same runs, also different for each language, and their documents."""
        found = spans_hashed(self.others, firsts, firsts + size, OTHER_WORD_BASE, PRIME)
        found = (found + self.seed % np.uint64(PRIME) + np.uint64(size)) % np.uint64(PRIME)
        return found.astype(np.int64) << 32 | self.document[firsts]

    def phrase(self, first: int, size: int) -> str:
        """The words of a run with one space between them."""
        words = (self.text[self.starts[i] : self.ends[i]] for i in range(first, first + size))
        return b" ".join(words).translate(LOWER.tobytes()).decode()


def long_text(lang: str, text: bytes, document: int, size: int) -> Iterator[Stretch]:
    """A text in stretches, such that every run of words starts in exactly one of them."""
    at, wanted, final = 0, size, False
    while not final:
        final = at + wanted >= len(text)
        stretch = Stretch(lang, text[at : at + wanted], [(0, document)], final)
        if stretch.stop:
            yield stretch
            at, wanted = at + int(stretch.starts[stretch.stop]) if not final else len(text), size
        else:  # only a few long words, or none
            wanted *= 2


def stretches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[Stretch]:
    """The texts of ``document, lang, text`` rows, short ones of a language joined by line breaks."""
    waiting: dict[str, list[tuple[int, bytes]]] = {}
    total = 0

    def joined() -> Iterator[Stretch]:
        for lang, rows in waiting.items():
            starts = np.cumsum([0, *(len(text) + 1 for _, text in rows)]).tolist()
            yield Stretch(lang, b"\n".join(text for _, text in rows), list(zip(starts, (number for number, _ in rows))))
        waiting.clear()

    for batch in batches:
        for row in range(batch.num_rows):
            document, lang = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
            text = batch.column(2)[row].as_buffer() if batch.column(2)[row].is_valid else None
            text = text.to_pybytes() if text else b""
            if len(text) > size:
                yield from long_text(lang, text, document, size)
                continue
            if total + len(text) >= size:
                yield from joined()
                total = 0
            waiting.setdefault(lang, []).append((document, text))
            total += len(text) + 1
    yield from joined()


def added_up(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Rows as in ``COUNTS``, one for each run of equal fingerprints and second polynomials."""
    fingerprints, n, witnesses = map(np.concatenate, zip(*found))
    order = np.argsort(fingerprints)
    fingerprints, witnesses = fingerprints[order], witnesses[order]
    second = witnesses >> 32
    first = np.flatnonzero(np.r_[True, (fingerprints[1:] != fingerprints[:-1]) | (second[1:] != second[:-1])][: len(order)])
    columns = [fingerprints[first], np.add.reduceat(n[order], first) if len(first) else n, witnesses[first]]
    table = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["fingerprint", "n", "witness"])
    for at in range(0, table.num_rows, 100_000):
        yield table.slice(at, 100_000)


def is_marked(marks: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """True where the fingerprint's bit is set in ``marks``; also for a few others that share it."""
    bit = fingerprints % (64 * len(marks))
    return marks[bit >> 6] >> (bit & 63) & 1 == 1


def marked(fingerprints: DataFrame, bits: int = MARKS) -> Broadcast:
    """A table of ``bits`` bits, whatever the number of fingerprints, with theirs set."""
    bit = F.col("fingerprint") % bits
    words = fingerprints.groupBy(F.shiftright(bit, 6).alias("word"))
    words = words.agg(F.bit_or(F.expr(f"shiftleft(1L, cast(fingerprint % {bits} % 64 as int))")).alias("mask")).toPandas()
    marks = np.zeros(bits // 64, np.int64)
    marks[words["word"].to_numpy(np.int64)] = words["mask"].to_numpy(np.int64)
    return fingerprints.sparkSession.sparkContext.broadcast(marks)


def texts_of(docs: DataFrame) -> DataFrame:
    """``document, lang, text``; the document is known by 32 bits, which others may share."""
    number = F.xxhash64("doc_id").bitwiseAND(F.lit(0xFFFFFFFF))
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    return docs.select(number.alias("document"), lang.alias("lang"), "text")


def frequent_runs(docs: DataFrame, sizes: tuple[int, ...], least: int, bits: int, stretch: int, within: Broadcast | None = None) -> DataFrame:
    """``fingerprint, n, low, high`` of the runs found ``least`` times or more.

    ``low`` and ``high`` are the smallest and the largest witness.  With ``within``,
    only runs are counted of which both the first and the last words are marked there.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for part in stretches(batches, stretch):
            for size in sizes:
                firsts = part.runs(size)
                if within:
                    for shift in (0, 1):
                        firsts = firsts[is_marked(within.value, part.fingerprints(firsts + shift, size - 1, bits))]
                n = np.ones(len(firsts), np.int64) if size else np.full(len(firsts), part.stop)
                found.append((part.fingerprints(firsts, size, bits), n, part.witnesses(firsts, size)))
                waiting += len(firsts)
            if waiting >= COMBINED:
                yield from added_up(found)
                found, waiting = [], 0
        if found:
            yield from added_up(found)

    # The tasks have added up their own runs, so the rows are dealt out as they are.
    counts = texts_of(docs).mapInArrow(count, COUNTS).repartition("fingerprint").groupBy("fingerprint")
    total = counts.agg(F.sum("n").alias("n"), F.min("witness").alias("low"), F.max("witness").alias("high"))
    return checkpointed(total.where(F.col("n") >= least))


def read_phrases(docs: DataFrame, frequent: DataFrame, bits: int, stretch: int) -> DataFrame:
    """``lang, size, phrase, n`` of frequent runs, read from the documents that their witnesses name."""
    wanted = frequent.groupBy(F.col("low").bitwiseAND(F.lit(0xFFFFFFFF)).alias("document")).agg(F.collect_list("fingerprint").alias("wanted"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                left = np.array(batch.column(3)[row].as_py())
                for part in stretches([batch.slice(row, 1)], stretch):
                    for size in range(LONGEST + 1):
                        firsts = part.runs(size)
                        fingerprints = part.fingerprints(firsts, size, bits)
                        hit = np.isin(fingerprints, left)
                        found = dict(zip(zip(fingerprints[hit].tolist(), (part.witnesses(firsts[hit], size) >> 32).tolist()), firsts[hit].tolist()))
                        rows += [(*key, size, part.phrase(first, size), part.lang) for key, first in found.items()]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["fingerprint", "second", "size", "phrase", "lang"])

    pointed = texts_of(docs).join(wanted, "document").select("document", "lang", "text", "wanted")
    phrases = pointed.mapInArrow(read, "fingerprint long, second long, size int, phrase string, lang string").distinct()
    return phrases.join(frequent.select("fingerprint", F.shiftright("low", 32).alias("second"), "n"), ["fingerprint", "second"]).select("lang", "size", "phrase", "n")


def recounted(docs: DataFrame, shared: DataFrame, least: int, bits: int, stretch: int) -> DataFrame:
    """``lang, size, phrase, n`` of the runs whose fingerprints are ``shared``, counted by their words."""
    marks = marked(shared)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["fingerprint", "lang", "size", "phrase", "n"]
        for part in stretches(batches, stretch):
            for size in range(LONGEST + 1):
                firsts = part.runs(size)
                fingerprints = part.fingerprints(firsts, size, bits)
                hit = is_marked(marks.value, fingerprints)
                phrases = [part.phrase(i, size) for i in firsts[hit].tolist()]
                n = [1 if size else part.stop] * len(phrases)
                columns = [pa.array(fingerprints[hit]), pa.array([part.lang] * len(n), pa.string()), pa.array([size] * len(n), pa.int32()), pa.array(phrases, pa.string()), pa.array(n, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names)

    found = texts_of(docs).mapInArrow(count, "fingerprint long, lang string, size int, phrase string, n long")
    found = found.join(shared.select("fingerprint"), "fingerprint", "left_semi")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def frequent_phrases(docs: DataFrame, least: int = 10, bits: int = 63, stretch: int = STRETCH) -> DataFrame:
    """``lang, size, phrase, n`` of every phrase of up to three words found ``least`` times or more.

    The phrase of no words stands for all words of its language.  ``bits`` is the
    length of a fingerprint; the result does not depend on it, nor on ``stretch``.
    """
    short = frequent_runs(docs, (0, 1, 2), least, bits, stretch)
    frequent = short.unionByName(frequent_runs(docs, (3,), least, bits, stretch, marked(short)))
    frequent = frequent.groupBy("fingerprint").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    shares = F.shiftright("low", 32) != F.shiftright("high", 32)
    phrases = read_phrases(docs, frequent.where(~shares), bits, stretch)
    shared = frequent.where(shares).select("fingerprint")
    if not shared.isEmpty():
        phrases = phrases.unionByName(recounted(docs, shared, least, bits, stretch))
    return checkpointed(phrases)


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, bits: int = 63, stretch: int = STRETCH) -> DataFrame:
    """Each language's ``top`` phrases of two or three words by how much they stand together.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, and ``n``
    all words.  The score is ``1000000 * a * a / (l * r)``, rounded down.  A phrase is
    left out if a longer one holds it in at least half of its places.
    """
    found = frequent_phrases(docs, least, bits, stretch)
    words = F.split("phrase", " ")
    phrases = found.where("size > 1").select("lang", "phrase", "size", words.alias("words"), F.col("n").alias("a"))

    def part(start: int, length: int) -> Column:
        return F.array_join(F.slice("words", start + 1, length), " ")

    cuts = [F.when(F.col("size") > k, F.struct(F.lit(k).alias("k"), part(0, k).alias("left"), part(k, LONGEST).alias("right"))) for k in range(1, LONGEST)]
    cuts = phrases.select("lang", "phrase", "a", F.inline(F.array_compact(F.array(*cuts))))
    left = found.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = found.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("(1000000BD * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(weakest)

    inner = [F.when((F.col("size") > length) & (F.col("size") >= start + length), part(start, length)) for length in range(2, LONGEST) for start in range(LONGEST - length + 1)]
    longer = phrases.select("lang", F.col("a").alias("longer"), F.explode(F.array_compact(F.array(*inner))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")

    # A language can hold most phrases, so all are put in order over many tasks, language by language.
    placed = with_positions(kept, [F.asc("lang"), F.desc("cut.score"), F.desc("a"), F.asc("phrase")])
    first = broadcast_if_small(placed.groupBy("lang").agg(F.min("position").alias("first")), MOST_LANGUAGES)
    best = placed.join(first, "lang").withColumn("rank", F.col("position") - F.col("first") + 1).where(F.col("rank") <= top)
    total = found.where("size = 0").select("lang", "n")
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
