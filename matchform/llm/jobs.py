"""The operators applied to stored tables: each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import (
    decontamination,
    language_id,
    licenses,
    packing,
    phrases,
    piece_encoding,
    quality_model,
    quality_rules,
    secret_scan,
    similarity_join,
    substring_dedup,
    token_counts,
)
from matchform.sources.tables import read_table

SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 4096


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: a row per piece with its place."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, packing.default_tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    counts = token_counts.count_tokens(docs, packing.default_tokenizer("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of the base kinds, a digest of their places, and all places."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["rule"] < len(secret_scan.BASE_RULES))
    kinds = F.col("spans.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
        for rule in secret_scan.BASE_RULES
    ]
    return found.select("doc_id", *counts, F.sha2(_span_list(base), 256).alias("base_sha256"), _span_list(F.col("spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in 10-word windows of the benchmark, and a digest of the items hit."""
    hits = decontamination.benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.flatten("hits.items")))
    return hits.select(
        "doc_id",
        "n_words",
        F.size(decontamination.hit_words(F.col("hits"))).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document; the score is 1 for a phrase, else the best coverage of a notice."""
    found = licenses.license_spans(read_table(spark, tables_dir, "documents"))
    starts, labels = F.col("phrases.start"), F.col("phrases.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(labels, "spans.template"))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))).alias("score"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model learned from the three quarters that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs.where(~held_out), packing.default_tokenizer("piece_bpe_32k.model"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predicted_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document for simple rules, and whether these and its histograms let it stay."""
    found = quality_rules.judge_documents(read_table(spark, tables_dir, "documents"))
    failed = quality_rules.fails_counts()
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("typical")).alias("kept"), "class_distance", "word_distance")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is of good quality, learned from the two thirds of the labels that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality_model.train(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality_score(docs, model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of similar texts that each document belongs to, and its number of links."""
    return similarity_join.join_similar(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat 50-word passages of earlier ones, and a digest of the words that stay."""
    kept = substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many ids every document has, and digests of them and of the text that they decode to."""
    model = packing.default_tokenizer("piece_bpe_32k.model")
    encoded = piece_encoding.encode_documents(read_table(spark, tables_dir, "documents"), model)
    return piece_encoding.decode_documents(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most, of those found ten times or more."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"), least=10, top=2000)
