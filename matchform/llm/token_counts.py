"""Count the tokens of every document with a SentencePiece model.

Texts go to the library in batches of about equal bytes, and only counts come
back.  Long texts are cut where no token can cross: a single space between two
other characters.  No piece of the vocabulary holds a space after another
character, and the library starts every text with the space that the cut took.

Inputs: null and empty texts have no bytes and no tokens.  Repeated rows are
counted one by one, an empty table gives an empty result, and columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: SentencePiece writes a space as this character, so a text may hold it as a space too.
SPACE = "▁"
CUT = re.compile(f"(?<=[^ {SPACE}]) (?=[^ {SPACE}])")


def safe_parts(text: str, size: int) -> Iterator[str]:
    """Parts of at least ``size`` characters (but for the last) whose token counts add up to the text's."""
    start = 0
    while len(text) - start > size and (cut := CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def crosses_spaces(pieces: Iterable[str]) -> bool:
    """True if a piece of the vocabulary holds a space after another character."""
    return any(SPACE in piece.lstrip(SPACE) for piece in pieces)


def count_tokens(docs: DataFrame, model_path: str, part_chars: int = 20_000, batch_chars: int = 400_000) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document; whole texts, no special tokens added."""
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        encoder = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        whole = crosses_spaces(map(encoder.id_to_piece, range(encoder.get_piece_size())))
        for batch in batches:
            totals = np.zeros(batch.num_rows, np.int64)
            parts: list[str] = []
            rows: list[int] = []
            waiting = 0

            def flush() -> None:
                np.add.at(totals, rows, [len(ids) for ids in encoder.encode(parts, num_threads=1)])

            for row, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                for part in [text] if whole else safe_parts(text, part_chars):
                    parts.append(part)
                    rows.append(row)
                    waiting += len(part)
                    if waiting >= batch_chars:
                        flush()
                        parts, rows, waiting = [], [], 0
            if parts:
                flush()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(totals)], ["doc_id", "n_bytes", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select("doc_id", "text", n_bytes).mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
