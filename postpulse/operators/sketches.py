"""Bounded-memory estimates for very large archives.

* Distinct posts per day: HyperLogLog++ (``approx_count_distinct``), a fixed
  few kilobytes per day whatever the number of posts.
* Heavy-hitter terms per day: Misra-Gries summaries. Each task keeps at most
  ``k`` counters per day, shrinking them whenever they overflow; a term's
  counter undercounts it by at most (the task's occurrences) / (k + 1). Summing
  the task summaries per (day, term) adds those bounds up to T / (k + 1), T
  being the day's total occurrences. With ``k = ceil(1 / error)`` every
  estimate is within ``error * T`` of the truth, and only ``k`` rows per day
  and task cross the shuffle.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python tasks do not import this package: the code of its UDFs travels
# with each task, so executors need no copy of the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct_by_day(rows: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """``(day, n_rows, n_est)``: exact rows and estimated distinct ``key`` values per day."""
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(key, rsd).cast("bigint").alias("n_est"),
    )


_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("term", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def _shrink(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction of one day's counters to at most ``k`` entries."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summaries(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        totals: dict = {}
        for batch in batches:
            batch = batch.dropna(subset=["term"])
            if batch.empty:
                continue
            grouped = batch.groupby(["day", "term"]).size()
            for day, per_term in grouped.groupby(level=0):
                per_term = per_term.droplevel(0)
                totals[day] = totals.get(day, 0) + int(per_term.sum())
                merged = per_term if day not in counters else counters[day].add(per_term, fill_value=0)
                counters[day] = _shrink(merged, k) if len(merged) > 2 * k else merged
        for day, per_term in counters.items():
            per_term = _shrink(per_term, k)
            if len(per_term):
                yield pd.DataFrame({"day": day, "term": per_term.index.astype(object), "n": per_term.values.astype("int64")})
        if totals:
            yield pd.DataFrame({"day": list(totals), "term": [None] * len(totals), "n": list(totals.values())})

    return run


def heavy_hitters_by_day(day_terms: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """``(day, term, n_est)`` for terms holding at least ``support`` of the day's occurrences.

    Every term with a true share of at least ``support`` is returned; none with
    a share below ``support - error`` is; each ``n_est`` is within ``error * T``.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    k = math.ceil(1 / error)
    summaries = day_terms.select("day", "term").mapInPandas(_summaries(k), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("day", "term").agg(F.sum("n").alias("n_est"))
    totals = merged.where(F.col("term").isNull()).select("day", F.col("n_est").alias("_total"))
    counted = merged.where(F.col("term").isNotNull())
    threshold = F.lit(support - error) * F.col("_total")
    return counted.join(totals, "day").where(F.col("n_est") >= threshold).select("day", "term", F.col("n_est").cast("bigint"))
