"""Encode documents with a SentencePiece byte-pair model, and decode them.

The encoding of a text's prefix ends in exactly one piece: the one among the
vocabulary's matches there that may follow the last piece of what stands before
it.  Two pieces may follow each other if merging their joined text gives just
these two.  So one walk through an automaton's matches fills a table with every
prefix's last piece, and the ids are read from the table's end backwards.  The
work grows with the length of the text, not with its number of merges.

No piece holds a space after another character in the usual vocabularies, so a
text is encoded word by word and the ids of short words are kept for reuse.

Inputs: null and empty texts have no ids and decode to an empty text.  Repeated
rows each get their own result, an empty table gives an empty result, and columns
other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchform.llm.token_counts import SPACE, crosses_spaces

#: Each task keeps the ids of so many words of up to so many characters, and the tests of so many pairs, for reuse.
KEPT_WORDS, KEPT_CHARS, KEPT_PAIRS = 300_000, 40, 400_000


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Parts of a text that no piece crosses, for a vocabulary whose pieces hold spaces only in front.

    Characters that stand side by side in a piece belong together, also through
    others.  The largest such group, in practice the letters, is parted from those of
    ASCII's punctuation and digits.
    """
    group = {}  # each character's group, as a set that its members share
    for piece in pieces:
        for one, other in zip(piece, piece[1:]):
            if SPACE not in (one, other):
                small, large = sorted((group.setdefault(one, {one}), group.setdefault(other, {other})), key=len)
                if small is not large:
                    large |= small
                    group.update(dict.fromkeys(small, large))
    largest = max(group.values(), key=len, default=set())
    apart = {c for members in group.values() if members is not largest and any(map(str.isascii, members)) for c in members}
    apart |= {c for c in map(chr, range(128)) if c not in group}  # no piece joins these to anything
    others = "".join(map(re.escape, sorted(apart)))
    return re.compile(f"{SPACE}*[{others}]+|{SPACE}*[^{others}{SPACE}]+|{SPACE}+")


class PrefixEncoder:
    """Encodes texts as the model does: the best-scored neighbours merge first, the leftmost of equal ones."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        special = (vocabulary.is_control, vocabulary.is_unknown, vocabulary.is_byte, vocabulary.is_unused)
        self.names = {i: vocabulary.id_to_piece(i) for i in range(size) if not any(test(i) for test in special)}
        self.scores = {piece: vocabulary.get_score(i) for i, piece in self.names.items()}
        self.byte_ids = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.start = size  # stands before a text; the characters outside the vocabulary are numbered from here on
        self.words = None if crosses_spaces(self.scores) else word_pattern(self.scores)
        self.matches = ahocorasick.Automaton()
        for i, piece in self.names.items():
            self.matches.add_word(piece, (i, len(piece)))
        self.matches.make_automaton()
        self.followers: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging neighbours, from single characters on."""
        parts = list(text)
        while True:
            pairs = [(self.scores[pair], -i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in self.scores]
            if not pairs:
                return parts
            at = -max(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, before: int, piece: int) -> bool:
        """True if ``piece`` stays whole after the piece or character ``before``, or at the start of a text."""
        if before == self.start:
            return self.merged(self.names[piece]) == [self.names[piece]]
        pair = [self.names.get(before) or chr(before - self.start - 1), self.names[piece]]
        return self.merged("".join(pair)) == pair

    def word_ids(self, word: str) -> list[int]:
        """Ids of a word in which spaces are written as the model writes them; characters outside the vocabulary become their bytes' ids."""
        followers = self.followers
        last = [-1] * len(word) + [self.start]  # read at -1 for what stands before the word
        for end, (piece, size) in self.matches.iter(word):
            if last[end] < 0:
                before = last[end - size]
                if before < 0:  # no piece of the vocabulary fits there, so the character stands for itself
                    before = last[end - size] = self.start + 1 + ord(word[end - size])
                fits = followers.get((before, piece))
                if fits is None:
                    if len(followers) >= KEPT_PAIRS:
                        followers.clear()
                    fits = followers[before, piece] = self.may_follow(before, piece)
                if fits:
                    last[end] = piece
        ids, end = [], len(word) - 1
        while end >= 0:
            if 0 <= last[end] < self.start:
                ids.append(last[end])
                end -= len(self.names[last[end]])
            else:
                ids.extend(self.byte_ids[b] for b in reversed(word[end].encode()))
                end -= 1
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        written = (SPACE + text.replace(" ", SPACE)) if text else ""
        found = []
        for word in self.words.findall(written) if self.words else [written]:
            ids = self.known.get(word)
            if ids is None:
                ids = np.array(self.word_ids(word), np.int32).tobytes()
                if len(word) <= KEPT_CHARS:
                    if len(self.known) >= KEPT_WORDS:
                        self.known.clear()
                    self.known[word] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids`` of every document: the ids of its whole text, without special tokens."""
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder(model.value)
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the ``text`` that the model's library reads from the ids."""
    with open(model_path, "rb") as file:
        model = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        decoder = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            texts = [decoder.decode(ids.values.to_numpy().tolist()) if ids.is_valid and len(ids) else "" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kept = encoded.select("doc_id", "ids")
    return kept.mapInArrow(decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
