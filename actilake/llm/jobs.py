"""Runnable text jobs over a folder of tables: (spark, folder) -> DataFrame.

Each reads whole tables (documents, and benchmark or labels where it needs them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actilake.llm import (codes, decontamination, encoding, language_model, licenses, packing, pii, quality, rules, simhash, substrings, toxicity,
                          whitening)
from actilake.session import checkpoint_root, configure
from actilake.tables import read_table


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_root(configure(spark))
    return read_table(spark, folder, name)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside a benchmark window, and the items found, as a count and a digest."""
    found = decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    hit = decontamination.hit_words()
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "longest")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: log-probability of its words, each given its neighbours on both sides."""
    return language_model.score_documents(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside a passage of an earlier document, and a digest of the rest."""
    return substrings.remove_repeats(_table(spark, folder, "documents"), window=13, keep_text=False)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: licences whose text or notice it carries."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: expected quality grade, probability of the best grade, and whether it is kept."""
    rated = quality.rate_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return rated.withColumnRenamed("selected", "kept")


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: expected severity, probability of the worst grade, and whether it counts as toxic."""
    rated = toxicity.rate_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return rated.withColumnRenamed("selected", "toxic")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per token piece of every document: its training sequence of 1024 tokens and its place there."""
    return packing.pack(_table(spark, folder, "documents"), packing.vocabulary_path(), length=1024, end_id=2)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: numbers of e-mail, IP, card and phone spans, a digest of them, and the list and number of all spans."""
    fixed = pii.KINDS[:4]
    return pii.find_personal_data(_table(spark, folder, "documents")).select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in fixed), F.sha2(pii.listed(fixed), 256).alias("base_sha256"), pii.listed(pii.KINDS).alias("spans"),
        sum((F.size(k).cast("long") for k in pii.KINDS), F.lit(0).cast("long")).alias("n_spans"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: text statistics, whether the base checks fail, and the verdict of the learned rules."""
    return rules.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: SimHash fingerprint of its 3-word shingles, and the group of those within 3 bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=3)


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of its tokens, a digest of their ids, and a digest of the text decoded from them."""
    vocabulary = packing.vocabulary_path()
    tokens = encoding.decode(encoding.encode(_table(spark, folder, "documents"), vocabulary), vocabulary)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector and component: its whitened value and exact deviation from the mean (null beyond 64 bits)."""
    rows = whitening.whiten(_table(spark, folder, "embeddings"), components=8)
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its code, the error of the code, that of all vectors with its label, and a digest of the codebooks."""
    rows, book = codes.compress(_table(spark, folder, "embeddings"), parts=8, entries=16, rounds=6)
    return codes.add_label_errors(rows).select("vec_id", "code", "error", "label_error", F.lit(codes.codebook_digest(book)).alias("codebooks_sha256"))
