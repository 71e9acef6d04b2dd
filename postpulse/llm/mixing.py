"""Mixing sources to target weights by repeating or thinning their documents.

Words are summed per source, targets follow from the weights, and each source
gets a repetition rate. A document appears ``floor(rate)`` times, plus one copy
drawn by a hash with the rate's fraction as its probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.common import WORD_PATTERN, saved, whole_text

_SLOTS = 4096


def source_targets(
    totals: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``totals`` (source, source_size) with the ``target`` size of each source.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all sizes. No target exceeds ``most`` times its source's
    size; what is left over is shared again by weight among the others.
    Sources fill up in the order of limit to weight, so one running sum tells
    which of them are full. The table holds one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "position")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        totals.withColumn("position", F.row_number().over(order))
        .withColumn("weight", F.element_at(cycle, (F.col("position") - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("left", F.sum("source_size").over(everything) * share
                    - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onward))
        .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "position",
                                                                   "level"))).over(everything)["level"])
        .select("source", "source_size",
                F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target"))
    )


def _choose(slots: pd.DataFrame) -> pd.DataFrame:
    """Which hash slots of one source get the extra copy: each in turn, if it still fits into the words wanted."""
    slots = slots.sort_values("slot")
    rate, size = slots["target"].iloc[0], slots["source_size"].iloc[0]
    rate = rate / size if size else 1.0
    left, extra = (rate - math.floor(rate)) * size, []
    some = left > 0
    for words in slots["slot_size"]:
        extra.append(some and words <= left)
        left -= words if extra[-1] else 0
    # One more slot may come nearer than stopping short.
    others = slots["slot_size"].where(~np.array(extra, bool))
    if some and others.min() < 2 * left:
        extra[int(np.nanargmin(others))] = True
    slots["copies"] = math.floor(rate) + np.array(extra, np.int64)
    return slots[["source", "slot", "source_size", "target", "copies"]]


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int, *more: Column) -> DataFrame:
    """(id, source, size, slot) and ``more`` columns of every document."""
    size = F.regexp_count(whole_text(text_col), F.lit(WORD_PATTERN)).cast("long")
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"), *more).withColumn(
        "slot", F.pmod(F.xxhash64(F.lit(seed), "id", "size"), F.lit(_SLOTS)))


def _copies(rows: DataFrame, **targets) -> DataFrame:
    """(of, of_slot, source_size, target, copies): how often the documents of each source and hash slot appear."""
    slots = saved(rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size")))
    sources = source_targets(slots.groupBy("source").agg(F.sum("slot_size").alias("source_size")), **targets)
    sized = slots.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    return sized.groupBy("source").applyInPandas(
        _choose, "source string, slot long, source_size long, target double, copies long").withColumnsRenamed(
        {"source": "of", "slot": "of_slot"})


def _same_slot() -> Column:
    return F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("of_slot"))


def plan_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17,
    **targets,
) -> DataFrame:
    """One row per document: id, size, source_size, target and ``copies``.

    Size is the number of words (0 for a missing text). A hash of seed, id and
    size puts every document into one of 4,096 slots of its source. Slots get the
    extra copy in turn as long as they fit into the fraction of the source that
    is wanted, so few or uneven documents meet the target as well as whole
    documents can. Reruns agree. Rows that repeat an id are each counted.
    """
    rows = saved(_sized(docs, id_col, text_col, source_col, seed))
    return rows.join(_copies(rows, **targets), _same_slot()).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 17, **targets) -> DataFrame:
    """``docs`` with each row repeated as ``plan_copies`` says; rows with no copy are left out."""
    plan = saved(_copies(saved(_sized(docs, id_col, text_col, source_col, seed)), **targets))
    rows = _sized(docs, id_col, text_col, source_col, seed, F.struct("*").alias("_doc"))
    return rows.join(plan.where("copies > 0"), _same_slot()).select(
        "_doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("_doc.*")
