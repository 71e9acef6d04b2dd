"""How posts are passed on: the spread of each retweeted post, and the accounts that the conversation repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import times
from postpulse.operators.dedupe import first_delivery
from postpulse.session import checkpoint_root

DAMPING = 0.85
_STEPS = 8  # steps of the score sum between two checkpoints


def retweet_spread(tweets: DataFrame) -> DataFrame:
    """Per retweeted post: retweets, accounts, first and last time, and when half of the retweets had come.

    A post may draw a large part of all retweets, so its times are never sorted in one
    place: counts per hour tell the hour of the middle retweet, and only that hour is counted by the millisecond.
    """
    checkpoint_root(tweets.sparkSession)
    original = F.col("retweeted_status")
    retweets = first_delivery(tweets.select(
        "id", "file_name", original["id_str"].alias("original_id"), times.epoch_ms("timestamp_ms").alias("ms"),
        F.col("user.id").alias("account"), F.coalesce(original["extended_tweet"]["full_text"], original["text"]).alias("text"),
    )).where(F.col("original_id").isNotNull() & F.col("ms").isNotNull())
    retweets = retweets.withColumn("hour", F.floor(F.col("ms") / times.MS_PER_HOUR)).checkpoint()

    def middle(counts: DataFrame, keys: list[str], time: str, position: F.Column) -> DataFrame:
        """The ``time`` that holds the retweet at ``position``, and how many come before it."""
        group = Window.partitionBy(*keys)
        upto = F.sum("n").over(group.orderBy(time))
        placed = counts.withColumns({"_upto": upto, "_at": position})
        return placed.where((F.col("_upto") >= F.col("_at")) & (F.col("_upto") - F.col("n") < F.col("_at")))

    hours = retweets.groupBy("original_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    half = F.ceil(F.sum("n").over(Window.partitionBy("original_id")) / 2)
    hour = middle(hours, ["original_id"], "hour", half).select(
        "original_id", "hour", (F.col("_at") - F.col("_upto") + F.col("n")).alias("position"))
    moments = retweets.join(hour, ["original_id", "hour"]).groupBy("original_id", "position", "ms").agg(F.count(F.lit(1)).alias("n"))
    half_time = middle(moments, ["original_id"], "ms", F.col("position")).select(
        "original_id", F.timestamp_millis("ms").alias("half_time"))
    totals = retweets.groupBy("original_id").agg(
        F.count(F.lit(1)).alias("n_retweets"), F.count_distinct("account").alias("n_accounts"),
        F.timestamp_millis(F.min("ms")).alias("first_time"), F.timestamp_millis(F.max("ms")).alias("last_time"),
        F.min_by("text", "id").alias("text"),
    )
    return totals.join(half_time, "original_id").select(
        "original_id", "n_retweets", "n_accounts", "first_time", "half_time", "last_time", "text")


def retweet_links(tweets: DataFrame) -> DataFrame:
    """``(source, target, n)``: how often an account retweets another, names in lower case."""
    name = F.regexp_extract("text", "^RT @([A-Za-z0-9_]+):", 1)
    links = first_delivery(tweets.select(
        "id", "file_name", F.lower("user.screen_name").alias("source"),
        F.when(F.col("retweeted_status").isNotNull(), F.lower(name)).alias("target"),
    ))
    return links.where((F.col("target") != "") & (F.col("source") != F.col("target"))).groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("n"))


def influence(links: DataFrame, precision: float = 1e-9) -> DataFrame:
    """Score accounts by the links to them, each weighed by the score of the account it comes from (PageRank).

    ``links`` is the result of :func:`retweet_links`. Accounts without links from
    them share their score with all, which scales every score alike. So each account's score is, but for one
    common factor, 1 plus what its links bring: the sum of a series whose next
    terms come from the last ones by one join. The series stops once no term exceeds
    ``precision``; the terms left out then change no score by more than that share of it.
    Only accounts that retweet pass anything on, so the others join in at the end.
    """
    checkpoint_root(links.sparkSession)
    out = links.groupBy("source").agg(F.sum("n").alias("n_out"))
    links = links.join(out, "source").withColumn("weight", F.col("n") * DAMPING / F.col("n_out")).checkpoint()
    sources = links.select("source").distinct()
    inner = links.join(sources.withColumnRenamed("source", "target"), "target", "left_semi").select("source", "target", "weight")
    # A row without weight carries an account's sum over to the next step.
    moves = inner.unionByName(sources.select("source", F.col("source").alias("target"), F.lit(None).cast("double").alias("weight")))
    moves = moves.checkpoint()
    state = sources.select("source", F.lit(1.0).alias("total"), F.lit(1.0).alias("term"))
    largest = 1.0
    while largest > precision:
        for _ in range(_STEPS):
            brought = F.col("weight") * F.col("term")
            state = moves.join(state, "source").groupBy(F.col("target").alias("source")).agg(
                F.sum(F.coalesce(brought, "total")).alias("total"), F.sum(F.coalesce(brought, F.lit(0.0))).alias("term"))
        state = state.checkpoint()
        largest = state.agg(F.max("term")).first()[0] or 0.0
    ends = F.array(
        F.struct(F.col("target").alias("account"), F.col("n").alias("n_in"), F.lit(0).cast("bigint").alias("n_out"),
                 (F.col("weight") * F.col("total")).alias("brought")),
        F.struct(F.col("source").alias("account"), F.lit(0).cast("bigint").alias("n_in"), F.col("n").alias("n_out"),
                 F.lit(0.0).alias("brought")),
    )
    accounts = links.drop("n_out").join(state, "source").select(F.inline(ends)).groupBy("account").agg(
        F.sum("n_in").alias("n_retweeted"), F.sum("n_out").alias("n_retweets"), (F.sum("brought") + 1).alias("score")).checkpoint()
    whole = accounts.agg(F.sum("score")).first()[0] or 1.0
    return accounts.withColumn("score", F.col("score") / whole)
