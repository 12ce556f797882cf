"""Find licence notices in documents by voting on diagonals.

Every run of ``GRAM`` words of a document is joined to the places where it
stands in the templates.  Matches of one copy of a notice lie on one diagonal
(place in the document minus place in the template), or on neighbouring ones
where words were added or left out.  Diagonals close to each other are merged.
The words of the spans found so are then compared with the template's, and a span
stands if it holds enough of them.

Besides, fixed phrases are looked up word by word.  Everything runs in DataFrame
functions.  The templates are a short list, so their side of the join is small;
the spans are broadcast to the texts only if there are few.

Inputs: null and empty texts have no words and no notices.  Repeated rows each
get their own result.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchform.llm.license_texts import NOTICES
from matchform.llm.words import plain_words, text_key
from matchform.session import broadcast_if_small

GRAM = 3
PLACES = "array<struct<label:string,start:int>>"

#: Phrases that alone tell of a licence, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: So many texts with spans are broadcast at most; more are joined by a shuffle.
BROADCAST_TEXTS = 200_000


def word_grams(words: Column) -> Column:
    """A hash of each run of ``GRAM`` words, in order."""
    last = F.greatest(F.size(words) - (GRAM - 1), F.lit(0))
    return F.transform(F.slice(words, F.lit(1), last), lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, GRAM))))


def word_runs(words: Column) -> Column:
    """Each different run of ``GRAM`` words as text."""
    last = F.greatest(F.size(words) - (GRAM - 1), F.lit(0))
    return F.array_distinct(F.transform(F.slice(words, F.lit(1), last), lambda w, i: F.concat_ws(" ", F.slice(words, i + 1, F.lit(GRAM)))))


def template_grams(spark: SparkSession, notices: Sequence[tuple[str, str]]) -> DataFrame:
    """``gram, template, at, n_grams`` of every run of words in the templates, which are numbered from 0."""
    rows = F.array(*(F.struct(F.lit(number).alias("template"), F.lit(text).alias("text")) for number, (_, text) in enumerate(notices)))
    grams = spark.range(1).select(F.inline(rows)).select("template", word_grams(plain_words(F.col("text"))).alias("grams"))
    return grams.select("template", F.size("grams").alias("n_grams"), F.posexplode("grams").alias("at", "gram"))


def phrase_places(words: Column, phrase: str, label: str) -> Column:
    """``label, start`` of each place where the words of ``phrase`` stand one after the other."""
    parts = phrase.split(" ")
    at = F.sequence(F.lit(0), F.size(words) - 1)
    there = F.filter(at, lambda i: reduce(Column.__and__, (F.get(words, i + k) == p for k, p in enumerate(parts))))
    present = reduce(Column.__and__, (F.array_contains(words, p) for p in reversed(parts)))
    places = F.transform(there, lambda i: F.struct(F.lit(label), i)).cast(PLACES)
    return F.when(present, places).otherwise(F.array().cast(PLACES))


def voted_spans(texts: DataFrame, notices: Sequence[tuple[str, str]], coverage: float, shift: int) -> DataFrame:
    """``text_key, votes``: spans as ``start, end, template`` by the hashes of ``texts`` (``text_key, words``)."""
    grams = texts.select("text_key", F.posexplode(word_grams(F.col("words"))).alias("start", "gram"))
    votes = grams.join(F.broadcast(template_grams(texts.sparkSession, notices)), "gram").withColumn("diagonal", F.col("start") - F.col("at"))
    diagonals = votes.groupBy("text_key", "template", "n_grams", "diagonal").agg(
        F.min("start").alias("first"), F.max("start").alias("last"), F.collect_set("at").alias("places")
    )
    order = Window.partitionBy("text_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > shift, F.lit(False))
    merged = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(order))
        .groupBy("text_key", "template", "n_grams", "span")
        .agg(F.min("first").alias("start"), (F.max("last") + GRAM).alias("end"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    )
    spans = merged.where(F.size("places") >= coverage * F.col("n_grams"))
    return spans.groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("start", "end", "template"))).alias("votes"))


def license_spans(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, coverage: float = 0.75, shift: int = 2) -> DataFrame:
    """A row per document: ``doc_id, n_words, phrases, spans``.

    ``notices`` are pairs of a label and a text.  ``phrases`` is an array of ``label,
    start``; ``spans`` one of ``template`` (the label), ``start, end, coverage`` (words
    from 0, end exclusive) for spans that hold at least ``coverage`` of the runs of
    words in their text.  Diagonals up to ``shift`` apart merge.
    """
    words = F.col("words")
    texts = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), plain_words(F.col("text")).alias("words"))
    votes = broadcast_if_small(voted_spans(texts, notices, coverage, shift), BROADCAST_TEXTS)
    labels, runs = F.array(*(F.lit(label) for label, _ in notices)), F.array(*(word_runs(plain_words(F.lit(text))) for _, text in notices))

    def compared(span: Column) -> Column:
        wanted = F.get(runs, span["template"])
        there = F.array_intersect(word_runs(F.slice(words, span["start"] + 1, span["end"] - span["start"])), wanted)
        return F.struct(F.get(labels, span["template"]).alias("template"), span["start"].alias("start"), span["end"].alias("end"), (F.size(there) / F.size(wanted)).alias("coverage"))

    phrases = F.concat(*(phrase_places(words, phrase, label) for phrase, label in PHRASES.items()))
    spans = F.filter(F.transform("votes", compared), lambda s: s["coverage"] >= coverage)
    none = F.array().cast("array<struct<template:string,start:int,end:int,coverage:double>>")
    return texts.join(votes, "text_key", "left").select("doc_id", F.size("words").cast("long").alias("n_words"), phrases.alias("phrases"), F.coalesce(spans, none).alias("spans"))
