"""Numbering rows in a global order without moving all rows into one task.

A window with ``orderBy`` and no ``partitionBy`` sends every row to a single
task. Instead the rows are range-partitioned by the sort, checkpointed so the
partitioning is fixed, counted per partition (one small row per partition),
and each row's number is its partition's offset plus its position inside the
partition. Top-k cuts use ``orderBy().limit(k)``, which keeps at most ``k``
rows per task before the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1..n following ``order``; ``order`` must be a total order."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    indexed = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    )
    counts = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = indexed.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_offset") + F.col("_local") + F.lit(1)
    )
    return numbered.drop("_pid", "_local", "_offset")


def running_totals(df: DataFrame, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Replace each of ``columns`` by its sum over all rows up to this one in ``order``, a total order.

    Each partition of the sorted rows adds up its own, and starts from the sum of those before it.
    """
    checkpoint_root(df.sparkSession)
    placed = df.orderBy(*order).checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("_pid").agg(*[F.sum(c).alias(c) for c in columns])
    offsets = sums.select("_pid", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}") for c in columns])
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {c: F.col(f"_{c}") + F.sum(c).over(inside) for c in columns}
    return placed.join(F.broadcast(offsets), "_pid").withColumns(totals).select(df.columns)


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n.

    The limit is applied per task before the merge, so only ``n`` rows per
    task travel; numbering then works on at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: str, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group, numbered 1..n.

    ``row_number() <= n`` lets Spark insert a per-task group limit before the
    shuffle, so a group holding most rows still sends only ``n`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= n)
