"""Tell the language of documents with unigram models over the pieces of a public vocabulary.

Each language has a probability for every piece.  A word's probability is the sum
over all ways to cut it into pieces, found with the forward algorithm; a text's
is the product over its words.  Piece probabilities are learned by expectation
maximisation on labelled documents: Spark sums the expected counts, of which
there is at most one per language and piece.

Only letters count, in lower case.  Inputs: a null text, or one without a letter,
has language ``und`` and score 0.  Rows without a language teach nothing; without
any labelled row every language is ``und``.  Repeated rows count as often as they
occur.  Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.session import checkpointed

UNKNOWN = "und"
FAR_BELOW = 1.5  # of log probability a letter
ODD_WORDS = 100.0  # log probability that a few names or codes may cost any text
LETTERS = regex.compile(r"\p{L}+")
SHORT_WORD = 24  # longer words are scored one by one, and teach in parts of this length
WORDS_AT_ONCE = 4000  # whose cuts are in memory together
PRIME = np.uint64(0x9E3779B97F4A7C15)


def vocabulary_pieces(model_path: str) -> list[str]:
    """The vocabulary's pieces that consist of letters, in lower case."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if LETTERS.fullmatch(p))


def _letters(words: list[str]) -> np.ndarray:
    """One row of code points per word, filled up with zeros."""
    width = max(map(len, words), default=1)
    raw = "".join(w.ljust(width, "\0") for w in words).encode("utf-32-le")
    return np.frombuffer(raw, "<u4").reshape(len(words), width).astype(np.uint64)


@dataclass
class PieceModel:
    """``probability[k, l]``: of piece k in language l; the last row is for a letter outside the vocabulary."""

    languages: list[str]
    keys: np.ndarray  # hashes of the pieces, sorted
    probability: np.ndarray
    longest: int  # letters of a piece

    @staticmethod
    def hashes(letters: np.ndarray) -> np.ndarray:
        """For each row, the hash of its letters."""
        h = np.zeros(len(letters), np.uint64)
        for column in letters.T:
            h = np.where(column > 0, (h + column) * PRIME ^ (h >> np.uint64(29)), h)
        return h

    @classmethod
    def untrained(cls, pieces: list[str], languages: list[str]) -> PieceModel:
        """Every language alike; a piece's chance falls with its length."""
        letters = _letters(pieces)
        keys = cls.hashes(letters)
        order = np.argsort(keys)
        chance = 20.0 ** -(letters[order] > 0).sum(axis=1)
        chance = np.append(chance / chance.sum(), 1e-7)
        return cls(languages, keys[order], np.repeat(chance[:, None], len(languages), axis=1), letters.shape[1])

    def pieces_of(self, letters: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """The piece number of each word's letters from ``start`` to ``end``; -1 for none."""
        found = {}
        n, width = letters.shape
        for start in range(width):
            h = np.zeros(n, np.uint64)
            for end in range(start + 1, min(width, start + self.longest) + 1):
                column = letters[:, end - 1]
                h = (h + column) * PRIME ^ (h >> np.uint64(29))
                at = np.minimum(np.searchsorted(self.keys, h), len(self.keys) - 1)
                none = len(self.keys) if end == start + 1 else -1
                found[start, end] = np.where(column == 0, -1, np.where(self.keys[at] == h, at, none))
        return found

    def forward(self, letters: np.ndarray, pieces: dict[tuple[int, int], np.ndarray]) -> np.ndarray:
        """``sums[i]``: probability, summed over all cuts, of each word's first i letters by language."""
        n, width = letters.shape
        chances = np.vstack([self.probability, np.zeros(len(self.languages))])  # piece -1: impossible
        sums = np.zeros((width + 1, n, len(self.languages)))
        sums[0] = 1
        for (start, end), piece in sorted(pieces.items(), key=lambda x: x[0][1]):
            sums[end] += sums[start] * chances[piece]
        return sums

    def long_word_score(self, word: str) -> np.ndarray:
        """Log probability of one word of any length in each language."""
        letters = _letters([word])[0]
        pieces = np.full((len(letters), self.longest), -1)  # by last letter and length
        h = np.zeros(len(letters), np.uint64)
        for length in range(1, min(self.longest, len(letters)) + 1):
            h = h[: len(letters) - length + 1]
            h = (h + letters[length - 1 :]) * PRIME ^ (h >> np.uint64(29))
            at = np.minimum(np.searchsorted(self.keys, h), len(self.keys) - 1)
            pieces[length - 1 :, length - 1] = np.where(self.keys[at] == h, at, len(self.keys) if length == 1 else -1)
        chances = np.vstack([self.probability, np.zeros(len(self.languages))])
        sums = np.zeros((self.longest, len(self.languages)))  # of the last prefixes, the latest first
        sums[0], score = 1, np.zeros(len(self.languages))
        for end, found in enumerate(pieces):
            latest = (sums * chances[found]).sum(axis=0)
            sums[1:] = sums[:-1]
            sums[0] = latest
            if end % 8 == 7:  # the sums are kept near 1 and their size in ``score``
                size = sums.max(axis=0)
                sums /= size
                score += np.log(size)
        return score + np.log(sums[0])

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        scores = np.zeros((len(words), len(self.languages)))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for low, high in ((1, 4), (5, 8), (9, 12), (13, 16), (17, SHORT_WORD)):  # little filling up
            for rows in np.array_split(at := np.flatnonzero((lengths >= low) & (lengths <= high)), len(at) // WORDS_AT_ONCE + 1):
                if len(rows):
                    letters = _letters([words[i] for i in rows])
                    sums = self.forward(letters, self.pieces_of(letters))
                    scores[rows] = np.log(sums[lengths[rows], np.arange(len(rows))])
        for row in np.flatnonzero(lengths > SHORT_WORD):
            scores[row] = self.long_word_score(words[row])
        return scores

    def expected_counts(self, words: list[str], times: np.ndarray, language: int) -> np.ndarray:
        """How often each piece is used in ``words``, averaged over all cuts by their probability."""
        letters = _letters(words)
        n, width = letters.shape
        pieces = self.pieces_of(letters)
        sums = self.forward(letters, pieces)[:, :, language]
        ends = (letters > 0).sum(axis=1)
        chances = np.append(self.probability[:, language], 0)
        rest = np.zeros((width + 1, n))
        rest[ends, np.arange(n)] = 1
        for (start, end), piece in sorted(pieces.items(), key=lambda x: -x[0][0]):
            rest[start] += chances[piece] * rest[end]
        used = np.zeros(len(chances))
        for (start, end), piece in pieces.items():
            np.add.at(used, piece, times * sums[start] * chances[piece] * rest[end] / rest[0])
        return used[:-1]


def text_words(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    return LETTERS.findall((text or "").lower())


def short_parts(words: list[str]) -> list[str]:
    """``words`` with the long ones in parts, as the model learns from them."""
    return [w[i : i + SHORT_WORD] for w in words for i in range(0, len(w), SHORT_WORD)]


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, times``: how often each word, long ones in parts, stands in all texts labelled with a language."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words.setdefault(lang, Counter()).update(short_parts(text_words(text)))
            for lang, times in words.items():
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(times), "word": list(times), "times": pa.array(times.values(), pa.int64())})

    labelled = docs.where("lang is not null and text is not null").select("text", "lang")
    return labelled.mapInArrow(count, "lang string, word string, times long").groupBy("lang", "word").agg(F.sum("times").alias("times"))


def train(docs: DataFrame, model_path: str, rounds: int = 2) -> PieceModel:
    """Learn from the columns ``text`` and ``lang`` of all documents that have both.

    The words are counted once; each round then reads every different word only once.
    """
    languages = sorted(r["lang"] for r in docs.where("lang is not null and text is not null").select("lang").distinct().collect())
    model = PieceModel.untrained(vocabulary_pieces(model_path), languages)
    if not languages:
        return model
    # Dealt out anew, because the few bytes of the counts would be merged into few tasks.
    counted = checkpointed(word_counts(docs).repartition(4 * docs.sparkSession.sparkContext.defaultParallelism, "lang", "word"))
    for _ in range(rounds):
        sent = docs.sparkSession.sparkContext.broadcast(model)

        def expect(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            model = sent.value
            used = np.zeros(model.probability.shape)
            for batch in batches:
                langs, words, times = (np.array(c.to_pylist(), kind) for c, kind in zip(batch.columns, (object, object, np.int64), strict=True))
                for at, lang in enumerate(model.languages):
                    rows = np.flatnonzero(langs == lang)
                    for i in range(0, len(rows), WORDS_AT_ONCE):
                        part = rows[i : i + WORDS_AT_ONCE]
                        used[:, at] += model.expected_counts(list(words[part]), times[part], at)
            piece, lang = np.nonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(lang, pa.int32()), pa.array(used[piece, lang])], ["piece", "lang", "used"])

        # One row at most for each piece and language.
        used = counted.mapInArrow(expect, "piece int, lang int, used double").groupBy("piece", "lang").agg(F.sum("used").alias("used")).toPandas()
        counts = np.full(model.probability.shape, 0.01)
        counts[used["piece"], used["lang"]] += used["used"]
        model = PieceModel(languages, model.keys, counts / counts.sum(axis=0), model.longest)
    return model


def predicted_language(docs: DataFrame, model: PieceModel, known_words: int = 200_000) -> Column:
    """A column for ``docs``: a struct of ``lang_pred``, ``score``, ``letters`` and ``letter_score``.

    ``score`` is the language's probability given the text, among the learned
    ones.  ``letters`` counts those of the text's different words, so that a
    repeated name weighs once; ``letter_score`` is their log probability a letter.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, letters long, letter_score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = sent.value
        known: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for texts in batches:
            langs, sure, letters, fit = [], [], [], []
            for at in range(0, len(texts), 500):
                words = [text_words(t) for t in texts.iloc[at : at + 500]]
                new = [w for w in dict.fromkeys(w for ws in words for w in ws) if w not in known]
                if len(known) > known_words:  # forget, so that memory stays bounded
                    known, scores = {}, scores[:0]
                    new = list(dict.fromkeys(w for ws in words for w in ws))
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                scores = np.vstack([scores, model.word_scores(new)]) if new else scores
                for ws in words:
                    letters.append(sum(map(len, set(ws))))
                    if not ws or not model.languages:
                        langs.append(UNKNOWN)
                        sure.append(0.0)
                        fit.append(0.0)
                        continue
                    at_words = np.fromiter(map(known.__getitem__, ws), np.int64, len(ws))
                    total = scores[at_words].sum(axis=0)
                    best = int(total.argmax())
                    langs.append(model.languages[best])
                    sure.append(float(1 / np.exp(total - total[best]).sum()))
                    fit.append(float(scores[np.unique(at_words), best].sum()) / letters[-1])
            yield pd.DataFrame({"lang_pred": langs, "score": sure, "letters": letters, "letter_score": fit})

    return predict(F.col("text"))


def is_strange(found: Column, docs: DataFrame) -> Column:
    """Whether a text is far less probable than ``docs`` labelled with its predicted language, as junk and other languages are.

    ``found`` is the result of ``predicted_language``.  All labelled rows of ``docs``
    are read, so it should be a stored column there.
    """
    right = docs.select("lang", found.alias("found")).where("lang = found.lang_pred")
    strange = F.lit(False)
    # One row per language.
    for lang, usual in right.groupBy("lang").agg(F.percentile_approx("found.letter_score", 0.5)).collect():
        lost = (F.lit(usual - FAR_BELOW) - found["letter_score"]) * found["letters"]
        strange = strange | ((found["lang_pred"] == lang) & (lost > ODD_WORDS))
    return strange
