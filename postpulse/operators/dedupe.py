"""One row per post from an archive that delivers posts more than once.

A post can arrive twice in one file or again in later files. Its first
delivery is its row in the earliest file, ordered by the arrival number at
the end of the file name, then by name. Rather than a window (which sorts
every row of an id inside one task), the pick is a ``min`` over a struct led
by the file order: a hash aggregate with map-side partial aggregation, so ids
with many copies are reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import times


def first_delivery(tweets: DataFrame, columns: Sequence[str] | None = None, count_as: str | None = None) -> DataFrame:
    """Keep, per ``id``, the row from the earliest file.

    ``columns`` (default: all) are carried from that row; rows of one id within
    one file are equal, so the pick is deterministic. With ``count_as`` the
    number of rows of the id across all files is added under that name.
    """
    cols = ["file_name", *[c for c in (columns or tweets.columns) if c not in ("id", "file_name")]]
    ordered = F.struct(
        times.file_sequence("file_name").alias("_seq"),
        *[F.col(c) for c in cols],
    )
    aggs = [F.min(ordered).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = tweets.groupBy("id").agg(*aggs)
    out = ["id", *[F.col(f"_first.{c}").alias(c) for c in cols]]
    if count_as:
        out.append(count_as)
    return picked.select(*out)


def dedupe_tweets(tweets: DataFrame) -> DataFrame:
    """First delivery of each post with its author and the number of copies received."""
    first = first_delivery(
        tweets.select("id", "file_name", "created_at", "timestamp_ms", "text", F.col("user.screen_name").alias("screen_name")),
        count_as="n_copies",
    )
    return first.select("id", "file_name", "created_at", "timestamp_ms", "text", "screen_name", "n_copies")
