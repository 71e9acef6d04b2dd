"""Exact duplicates with the frequent texts handled apart.

A Misra-Gries type summary names every digest that holds a large share of the
rows. Their exact winners and sizes come from map-side aggregates and are
broadcast, so copies of a hot text never meet in one task. All other digests
are small groups and take an ordinary shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.common import saved, whole_text


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other characters kept."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def elect(
    rows: DataFrame, key: str, rank: str, best: Callable[[Column], Column] = F.max, frequent: int = 500,
    tracked: int = 8192,
) -> DataFrame:
    """``rows`` with ``elected`` (the best ``rank`` of the row's ``key``) and ``group_size``.

    ``tracked`` counters find every key held by more than about 1/``tracked``
    of the rows; the ``frequent`` largest of them are counted exactly and
    broadcast, which bounds that table at ``frequent`` rows. Results are the
    same for any setting. ``key`` is text and not null; ``rows`` are read
    several times, so they should be stored.
    """
    summary = rows.agg(F.expr(f"approx_top_k({key}, {frequent}, {tracked})").alias("top")).first()
    hot = F.col(key).isin([entry["item"] for entry in summary["top"] or []])
    winners = rows.where(hot).groupBy(key).agg(best(rank).alias("elected"), F.count("*").alias("group_size"))
    group = Window.partitionBy(key)
    rest = rows.where(~hot).select(
        "*", best(rank).over(group).alias("elected"), F.count("*").over(group).alias("group_size")
    )
    return rows.where(hot).join(F.broadcast(winners), key).select(rest.columns).unionByName(rest)


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``row``, ``text_sha256``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when identical after lower-casing A-Z; a missing text is
    empty. The row with the largest id stays. Among rows that repeat an id
    and its text, one stays, chosen by ``row``, the row's position in the
    input; rows without an id lose to all others. Other columns are ignored.
    """
    digests = saved(docs.select(
        F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row")).alias("rank"),
        F.sha2(lower_ascii(whole_text(text_col)), 256).alias("text_sha256"),
    ))
    return elect(digests, "text_sha256", "rank").select(
        F.col("rank.id").alias(id_col), "rank.row", "text_sha256", F.col("elected.id").alias("keep_id"),
        "group_size", (F.col("rank") == F.col("elected")).alias("kept"),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each text, with their columns.

    They are found again by id and text, so the result does not depend on how the
    input is split. Of rows that repeat both, any one stays.
    """
    def key(text: Column, row_id: Column) -> Column:
        return F.concat_ws(":", text, row_id.cast("string"))

    marked = mark_duplicates(docs, id_col, text_col).select(key(F.col("text_sha256"), F.col(id_col)).alias("_key"), "kept")
    kept = saved(marked.groupBy("_key").agg(F.count("*").alias("_rows"), F.max("kept").alias("kept")).where("kept").drop("kept"))
    rows = docs.select(F.struct("*").alias("_doc"), key(
        F.sha2(lower_ascii(whole_text(text_col)), 256), F.col(id_col)).alias("_key")).join(kept, "_key")
    single = rows.where("_rows = 1")
    if kept.where("_rows > 1").take(1):
        single = single.unionByName(rows.where("_rows > 1").groupBy("_key").agg(
            F.first("_doc").alias("_doc"), F.first("_rows").alias("_rows")).select(rows.columns))
    return single.select("_doc.*")
