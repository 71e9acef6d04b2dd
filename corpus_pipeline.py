"""From raw documents to packed training sequences: filter, de-duplicate, mix and pack.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame. The
runner writes each result as Parquet and hands the stored table to the next
stage. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm import exact_duplicates, mixing, near_duplicates, packing, quality
from postpulse.session import new_work_dir
from postpulse.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.drop_poor_documents(docs, model)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep the row with the largest id."""
    return exact_duplicates.drop_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates (five-word shingles, similarity 0.8), keep the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents until the sources meet their weights."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of 1,024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact duplicates", keep_one_exact_copy),
    ("near duplicates", keep_one_near_copy),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = f"{new_work_dir(spark, 'corpus')}/{name.replace(' ', '-')}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
