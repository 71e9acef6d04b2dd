"""Reading the stored tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def bounded_values(df: DataFrame, column: str, limit: int) -> list:
    """Distinct values of a small dimension column, checked against ``limit``.

    Word lists, stop words and keywords are fixed-size tables that become
    literals or broadcast sets. The check keeps a mistaken input from being
    pulled onto the driver: past ``limit`` the job fails instead.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct().limit(limit + 1).collect()
    if len(values) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values; not a small list")
    return sorted(r[0] for r in values)


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted, not estimated)."""
    return df.limit(max_rows + 1).count() <= max_rows
