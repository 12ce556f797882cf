"""Judge documents by how far their characters and common words are from their language's.

Each document has two histograms: of character classes and of common words.  The
references are the mean histograms of each language's documents, without those
that fail the rules on counts, and only of languages with ``LEAST_DOCUMENTS``, so
that a few odd texts are not their own reference.  A document
fails if its Jensen-Shannon distance to even the nearest language's reference is
above a limit.  Short texts say little, so a histogram only counts from a least length on.

Besides, each document gets counts that simple rules use: words, symbols,
repeated lines and repeated runs of eight words.

Inputs: null and empty texts have no words.  Rows without a language are judged
but are in no reference.  Without any reference there are no distances.  Repeated
rows each get their result.  Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.session import checkpointed

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for was on are with as be at this have from or "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine "
    "de la le et les des en un du une que est pour qui dans par sur pas au "
    "el y los se del las por con una su para es al lo como más"
).split()
SYMBOLS = "#*$%&|<>"
RUN_WORDS = 8
LEAST_DOCUMENTS = 20

#: Of each byte: 0 lower-case letter, 1 capital, 2 digit, 3 space, 4 line break, 5 mark, 6 other symbol, 7 not ASCII.
CLASSES = np.array(
    [
        0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b in b" \t" else 4 if b in b"\r\n" else 5 if b in b".,;:!?'\"()-" else 6 if b < 128 else 7
        for b in range(256)
    ],
    np.uint8,
)


def repeated_run_words(words: list[bytes]) -> int:
    """Words that lie in a run of ``RUN_WORDS`` words found twice or more, the first one included."""
    n = len(words) - RUN_WORDS + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(number) == len(words):
        return 0
    for step in (1, 2, 4):  # numbers for runs of 2, 4 and 8 words; equal only for equal words
        ids = np.unique(ids[:-step] * len(words) + ids[step:], return_inverse=True)[1]
    again = np.bincount(ids)[ids] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(again), 1)
    np.add.at(edges, np.flatnonzero(again) + RUN_WORDS, -1)
    return int((np.cumsum(edges)[:-1] > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def text_measures(docs: DataFrame) -> DataFrame:
    """The counts and both histograms of every document."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = f"doc_id {id_type}, lang string, " + ", ".join(f"{c} long" for c in counts) + ", classes array<int>, common array<int>"
    place = {w.encode(): i for i, w in enumerate(dict.fromkeys(COMMON_WORDS))}

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, classes, common = [], [], []
            for value in batch.column(2):
                text = value.as_py() or ""
                raw = text.encode()
                words = raw.split()  # at the six ASCII white-space characters
                chars = len(text) - sum(map(text.count, " \t\n\r\x0b\x0c"))
                rows.append((len(words), chars, sum(map(text.count, SYMBOLS)), repeated_lines(raw), repeated_run_words(words)))
                classes.append(np.bincount(CLASSES[np.frombuffer(raw, np.uint8)], minlength=8).astype(np.int32))
                held = [place.get(w, -1) for w in raw.lower().split()]
                common.append(np.bincount(np.array(held, np.int64) + 1, minlength=len(place) + 1).astype(np.int32))
            columns = list(np.array(rows, np.int64).reshape(-1, len(counts)).T)
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *map(pa.array, columns), pa.array(classes, lists), pa.array(common, lists)],
                ["doc_id", "lang", *counts, "classes", "common"],
            )

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return docs.select("doc_id", lang.cast("string").alias("lang"), "text").mapInArrow(measure, schema)


def fails_counts() -> Column:
    """Whether a text is under 20 words, or over 30 % of its words are in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def shares(histogram: str, size: int) -> Column:
    """The mean over documents of each entry's share of its histogram."""
    total = F.aggregate(histogram, F.lit(0), lambda a, x: a + x)
    return F.array(*(F.avg(F.col(histogram)[i] / F.when(total > 0, total)) for i in range(size)))


def distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts to the nearest reference."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    best = np.ones(len(p))
    for q in references:
        m = (p + q) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            each = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
        best = np.minimum(best, np.sqrt(np.clip(each.sum(axis=1) / 2, 0, 1)))
    return best


def judge_documents(
    docs: DataFrame,
    max_class_distance: float = 0.25,
    max_mean_distance: float = 0.24,
    least_chars: int = 200,
    least_words: int = 50,
) -> DataFrame:
    """The counts of every document, its ``class_distance`` and ``word_distance``, and ``typical``.

    ``typical`` is false if the distance of the characters, or the mean of both
    distances, exceeds its limit.  A distance is null, and nothing is held against
    the text for it, for texts under ``least_chars`` characters or ``least_words``
    words, and if no language has enough documents for a reference.
    """
    measures = checkpointed(text_measures(docs))
    n_common = len(set(COMMON_WORDS)) + 1
    long_enough = measures.where((F.col("word_chars") >= least_chars) & (F.col("n_words") >= least_words))
    usual = long_enough.where(F.col("lang").isNotNull() & ~fails_counts())
    references = usual.groupBy("lang").agg(F.count("*").alias("n"), shares("classes", 8).alias("classes"), shares("common", n_common).alias("common"))
    references = references.where(F.col("n") >= LEAST_DOCUMENTS).toPandas()  # one row per language
    classes, common = (np.array(references[c].tolist()).reshape(-1, n) for c, n in (("classes", 8), ("common", n_common)))

    @F.pandas_udf("class_distance double, word_distance double")
    def distances(of_classes: pd.Series, of_common: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"class_distance": distance(np.stack(of_classes), classes), "word_distance": distance(np.stack(of_common), common)})

    found = measures.withColumn("distances", distances("classes", "common"))
    known = F.lit(len(references) > 0)
    class_distance = F.when(known & (F.col("word_chars") >= least_chars), F.col("distances.class_distance"))
    word_distance = F.when(known & (F.col("n_words") >= least_words), F.col("distances.word_distance"))
    far = F.coalesce(class_distance > max_class_distance, F.lit(False)) | F.coalesce((class_distance + word_distance) / 2 > max_mean_distance, F.lit(False))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        class_distance.alias("class_distance"), word_distance.alias("word_distance"), (~far).alias("typical"),
    )
