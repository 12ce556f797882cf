"""From raw documents to packed training sequences, in five stages.

Each stage reads what its predecessor kept.  All but the last return the columns
of ``documents``; the last gives the place of every piece in its sequence.
``run`` writes each stage's result as Parquet before the next one reads it, so a
lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import decontamination, language_id, packing, secret_scan, similarity_join
from matchform.session import checkpointed
from matchform.sources.tables import read_table

SURE_LANGUAGE = 0.5
SEQUENCE_TOKENS = 2048


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, in no known language, or between several.

    A text is in no known language if it is far less probable than the labelled
    ones.  If no document has a language, all with a letter stay.
    """
    model = language_id.train(docs, packing.default_tokenizer("piece_bpe_32k.model"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = checkpointed(docs.withColumn("found", language_id.predicted_language(docs, model)))
    found = F.col("found")
    sure = (found["lang_pred"] != language_id.UNKNOWN) & (found["score"] >= SURE_LANGUAGE)
    return judged.where(sure & ~language_id.is_strange(found, judged)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    return similarity_join.without_similar(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words, or a whole shorter item, of the benchmark."""
    return decontamination.remove_benchmark_documents(docs, read_table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each credential in the texts by its kind in brackets."""
    clean = secret_scan.redact_documents(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document, or each piece of a long one, its place in a sequence of 2048 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
