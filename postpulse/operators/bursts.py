"""Finding events as bursts of posts, with the words that mark them and the sentiment around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.functions import times
from postpulse.operators.ranking import top_n_per_group
from postpulse.operators.series import distinct_posts, with_epoch
from postpulse.session import checkpoint_root

DAY, WEEK = 24, 168  # hours


def event_bursts(scores: DataFrame, stopwords: Sequence[str], min_posts: int = 5, n_terms: int = 5) -> DataFrame:
    """One row per event: a run of hours with far more posts than the same hour had in the week before.

    An hour bursts with at least ``min_posts`` posts and more than twice the
    mean of that hour on the seven days before; the first week only serves for comparison. ``terms`` are the words
    whose share of the event's posts exceeds their share of the week before it the most.

    Posts are counted once by hour and word. All further tables hold hours, or
    counts of words in hours, so they grow with the period and not with the posts.
    """
    checkpoint_root(scores.sparkSession)
    posts = with_epoch(distinct_posts(scores.select("tweet_id", "time_stamp_ms", "tweets", "prediction")), "time_stamp_ms")
    words = tx.drop_words(tx.ascii_tokens(F.regexp_replace("tweets", tx.MENTION_OR_LINK, "")), stopwords)
    # The empty word stands for the post itself.
    counts = posts.select(
        F.floor(F.col("_ms") / times.MS_PER_HOUR).alias("hour"), (F.col("prediction") == 1.0).alias("positive"),
        F.explode(F.array_append(F.array_distinct(words), F.lit(""))).alias("word"),
    ).groupBy("hour", "word").agg(F.count(F.lit(1)).alias("n"), F.count_if("positive").alias("n_positive")).checkpoint()

    by_hour = Window.orderBy("hour")

    def total(column: str, first: int, last: int) -> F.Column:
        return F.sum(column).over(by_hour.rangeBetween(first, last))

    same_hour = sum((F.coalesce(total("n", -d * DAY, -d * DAY), F.lit(0)) for d in range(1, 8)), F.lit(0))
    hours = counts.where(F.col("word") == "").select(
        "hour", "n", "n_positive", same_hour.alias("same_hour"), F.min("hour").over(by_hour).alias("start"),
        (total("n_positive", -DAY, -1) / total("n", -DAY, -1)).alias("before"),
        (total("n_positive", 1, DAY) / total("n", 1, DAY)).alias("after"), total("n", -WEEK, -1).alias("n_week"),
    )
    bursting = hours.where(
        (F.col("n") >= min_posts) & (F.col("n") * 7 > F.col("same_hour") * 2) & (F.col("hour") - F.col("start") >= WEEK))
    events = bursting.withColumn("run", F.col("hour") - F.row_number().over(by_hour)).groupBy("run").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.sum("n").alias("n_posts"),
        (F.sum("n_positive") / F.sum("n")).alias("share_during"), F.min_by("before", "hour").alias("share_before"),
        F.max_by("after", "hour").alias("share_after"), F.min_by("n_week", "hour").alias("n_week"),
    ).drop("run").checkpoint()

    spans = events.select("first", "n_posts", "n_week", F.explode(F.sequence(F.col("first") - WEEK, "last")).alias("hour"))
    inside = F.col("hour") >= F.col("first")
    shares = counts.where(F.col("word") != "").join(spans, "hour").groupBy("first", "word").agg(
        (F.sum(F.when(inside, F.col("n"))) / F.first("n_posts")).alias("during"),
        (F.sum(F.when(~inside, F.col("n"))) / F.first("n_week")).alias("before"),
    )
    excess = F.round(F.col("during") - F.coalesce("before", F.lit(0.0)), 9)
    marked = shares.select("first", "word", excess.alias("excess")).where(F.col("excess") > 0)
    top = top_n_per_group(marked, "first", [F.col("excess").desc(), F.col("word")], n_terms)
    terms = top.groupBy("first").agg(F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("terms"))

    def start(hour: str) -> F.Column:
        return F.timestamp_seconds(F.col(hour) * 3600)

    return events.join(terms, "first", "left").select(
        start("first").alias("first_hour"), start("last").alias("last_hour"), "n_posts", "share_before", "share_during",
        "share_after", F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
    )
