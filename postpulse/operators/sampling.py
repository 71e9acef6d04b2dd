"""Reproducible splits and samples that do not depend on partitioning.

``randomSplit`` and ``sample`` draw per partition, so their result changes
when the input is partitioned differently. Here every decision is a hash of
the seed and the row's id (or of the draw number), computed inside each row:
the same seed gives the same rows on one core or a thousand executors.

The hash is the first eight hex digits of ``md5("<seed>:<id>")`` read as an
integer, which other SQL engines compute identically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Draws up to this number are sent to every task, 32 digits each.
_BROADCAST_DRAWS = 1_000_000


def seeded_hash(seed: int | str, key: Column, digits: int = 8) -> Column:
    """A uniform integer in [0, 16^digits) determined by ``seed`` and ``key``.

    ``digits`` hex digits of the md5 are used; at most 15 so the value fits a
    signed 64-bit integer.
    """
    if not 1 <= digits <= 15:
        raise ValueError("digits must be in 1..15")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, digits), 16, 10).cast("bigint")


def split_side(key: Column, train: float = 0.7, seed: int = 1234) -> Column:
    """``train`` or ``test`` for a key: about ``train`` of the keys train."""
    threshold = int(round(train * 10_000))
    return F.when(F.pmod(seeded_hash(seed, key), F.lit(10_000)) < threshold, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, train: float = 0.7, seed: int = 1234, key: str = "id") -> DataFrame:
    """Add ``side``; all rows of one key fall on one side."""
    return df.withColumn("side", split_side(F.col(key), train, seed))


def fold_of(key: Column, k: int = 10, seed: int = 7) -> Column:
    """The fold 0..k-1 of a key for k-fold cross-validation."""
    return F.pmod(seeded_hash(f"fold{seed}", key), F.lit(k)).cast("int")


def sample_exact(df: DataFrame, n: int = 40_000, seed: int = 34245, buckets: int = 4096) -> DataFrame:
    """Exactly ``n`` rows drawn uniformly with replacement, reproducibly.

    Rows are known by a digest of their content, so texts stay where they are
    read until the draws are made. Identical rows count as one digest with a
    multiplicity. Digests are laid end to end on the line [0, N) (N = all rows) in
    a fixed order: hash buckets, a bucket's offset from the bucket totals (one row
    per bucket), and a running sum inside the bucket. Draw ``j`` is the point
    ``u_j = hash(seed, j) mod N``; the digest whose interval holds ``u_j`` is found
    by an equi-join on fixed-width blocks of the line, each interval listing
    the blocks it touches. Only rows with a drawn digest are fetched then. Every
    step is partitioned; only the row count reaches the driver. ``buckets`` sets
    the parallelism of the running sums and the size of the (broadcast)
    bucket-offset table.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    spark = df.sparkSession
    cols = df.columns
    total = df.count()
    if total == 0 or n == 0:
        return df.limit(0)
    width = max(1, -(-total // n))  # about one draw per block
    content = F.struct(*[F.col(c) for c in cols])
    digests = df.select(F.md5(F.to_json(content, {"ignoreNullFields": "false"})).alias("_digest"), content.alias("_row"))
    distinct = digests.groupBy("_digest").agg(F.count(F.lit(1)).alias("_m"))
    distinct = distinct.withColumn("_b", F.pmod(F.xxhash64("_digest"), F.lit(buckets)))
    totals = distinct.groupBy("_b").agg(F.sum("_m").alias("_bm"))
    offsets = totals.select(
        "_b",
        F.coalesce(F.sum("_bm").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_boff"),
    )
    inside = Window.partitionBy("_b").orderBy("_digest").rowsBetween(Window.unboundedPreceding, -1)
    intervals = (
        distinct.withColumn("_local", F.coalesce(F.sum("_m").over(inside), F.lit(0)))
        .join(F.broadcast(offsets), "_b")
        .withColumn("_start", F.col("_boff") + F.col("_local"))
        .withColumn(
            "_block",
            F.explode(F.sequence(F.floor(F.col("_start") / width), F.floor((F.col("_start") + F.col("_m") - 1) / width))),
        )
    )
    draws = (
        spark.range(n)
        .select(F.pmod(seeded_hash(seed, F.col("id"), digits=15), F.lit(total)).alias("_u"))
        .withColumn("_block", F.floor(F.col("_u") / width))
    )
    hit = draws.join(intervals, "_block").where((F.col("_u") >= F.col("_start")) & (F.col("_u") < F.col("_start") + F.col("_m")))
    drawn = hit.groupBy("_digest").agg(F.count(F.lit(1)).cast("int").alias("_times"))
    drawn = F.broadcast(drawn) if n <= _BROADCAST_DRAWS else drawn
    fetched = digests.join(drawn, "_digest").groupBy("_digest").agg(F.first("_row").alias("_row"), F.first("_times").alias("_times"))
    return fetched.select("_row", F.explode(F.sequence(F.lit(1), "_times"))).select("_row.*")
