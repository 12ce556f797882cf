"""Column expressions for words that ignore case and punctuation, and for telling texts apart."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Everything in ASCII but digits and lower-case letters parts words; other characters are part of them.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    plain = F.length(text) == F.octet_length(text)  # only then does lower() change nothing else
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def plain_words(text: Column) -> Column:
    """The words of ``text`` in lower case; an empty array for null."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), SEPARATORS), ""), F.array().cast("array<string>"))


def text_key(text: Column) -> Column:
    """128 bits that stand for a text."""
    return F.struct(F.xxhash64(text).alias("one"), F.xxhash64(F.lit(1), text).alias("other"))
