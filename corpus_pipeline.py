"""From raw documents to packed training sequences.

Stages run in order. Each gets the documents that the one before has kept, and its result is written as
Parquet and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actilake.llm import decontamination, packing, pii, quality, simhash
from actilake.session import checkpoint_root, configure, work_dir
from actilake.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    configure(spark)
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by at most 3 differing bits."""
    checkpoint_root(configure(spark))
    return simhash.keep_one(docs, shingle=3, max_bits=3)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the wording of benchmark items; those that are mostly benchmark text go."""
    checkpoint_root(configure(spark))
    return decontamination.remove_items(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with addresses, numbers and secrets masked."""
    checkpoint_root(configure(spark))
    return pii.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in training sequences of 1024 tokens."""
    checkpoint_root(configure(spark))
    return packing.pack(docs, packing.vocabulary_path(), length=1024, end_id=2, keep_ids=True)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_text),
    ("personal data", mask_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
