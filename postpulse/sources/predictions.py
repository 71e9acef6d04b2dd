"""Storing scored posts as a day-partitioned table.

Scored posts are written as Parquet partitioned by their UTC day, so a later
analysis of one day reads only that day's folder (partition pruning), and a
job that lost an executor rewrites only the lost task's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import times


def with_day(scored: DataFrame, ms_text_col: str = "time_stamp_ms") -> DataFrame:
    """Add ``day``: the UTC date of an epoch-millisecond text column (null when unparsable)."""
    return scored.withColumn("day", times.utc_day(times.epoch_ms(F.col(ms_text_col))))


def write_predictions(scored: DataFrame, path: str) -> str:
    """Write rows partitioned by ``day``; rows without a day land in the null partition.

    Each task sorts its own rows by day and writes one file per day it holds;
    there is no shuffle by day, so a day with most of the posts is still
    written by every task in parallel.
    """
    scored.sortWithinPartitions("day").write.mode("error").partitionBy("day").parquet(path)
    return path


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a day-partitioned prediction table back, ``day`` as a date column."""
    return spark.read.option("basePath", path).parquet(path).withColumn("day", F.col("day").cast("date"))
