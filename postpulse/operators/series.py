"""Time series of scored posts: per day, per hour, changes and peaks.

Scores arrive with repeats (a post scored twice gives identical rows), so
posts are first reduced to one row per id. Daily tables have one row per
calendar day, so the gap filling and day-over-day windows below run on a
table bounded by the length of the collection period, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import times
from postpulse.operators.ranking import running_totals


def distinct_posts(scores: DataFrame, key: str = "tweet_id") -> DataFrame:
    """One row per post id (its rows are equal)."""
    return scores.dropDuplicates([key])


def with_epoch(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``_ms`` from an epoch-millisecond text column and keep rows where it parses."""
    return df.withColumn("_ms", times.epoch_ms(F.col(text_col))).where(F.col("_ms").isNotNull())


def fill_days(daily: DataFrame, day_col: str = "day", zero_cols: tuple[str, ...] = ()) -> DataFrame:
    """Every day from the first to the last of ``daily``, missing days with zeros.

    Each day is spread up to the next one, so ``daily`` is read once.
    """
    following = F.lead(day_col).over(Window.orderBy(day_col))
    until = F.coalesce(F.date_sub(following, 1), F.col(day_col))
    spread = daily.withColumn("_until", until).withColumn("_day", F.explode(F.sequence(day_col, "_until")))
    given = F.col("_day") == F.col(day_col)
    values = [
        F.when(given, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c) if c in zero_cols
        else F.when(given, F.col(c)).alias(c)
        for c in daily.columns if c != day_col
    ]
    return spread.select(F.col("_day").alias(day_col), *values)


def daily_counts(scored: DataFrame, ms_col: str = "_ms", positive: Column | None = None) -> DataFrame:
    """``(day, n_posts, n_positive)`` per UTC day with posts."""
    positive = positive if positive is not None else (F.col("prediction") == 1.0)
    return (
        scored.withColumn("day", times.utc_day(F.col(ms_col)))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(positive).alias("n_positive"))
    )


def daily_sentiment(scores: DataFrame) -> DataFrame:
    """Posts and positive predictions per UTC day, empty days filled with zeros."""
    posts = with_epoch(distinct_posts(scores), "time_stamp_ms")
    return fill_days(daily_counts(posts), zero_cols=("n_posts", "n_positive")).select("day", "n_posts", "n_positive")


def hourly_sentiment(scores: DataFrame) -> DataFrame:
    """Posts and positive predictions per UTC hour that has posts."""
    posts = with_epoch(distinct_posts(scores), "time_stamp_ms")
    return (
        posts.withColumn("hour", times.utc_hour(F.col("_ms")))
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("prediction") == 1.0).alias("n_positive"))
    )


def daily_share_changes(scores: DataFrame) -> DataFrame:
    """Every day with ``n_posts``, positive ``share`` and ``change`` from the previous day."""
    daily = fill_days(daily_counts(with_epoch(distinct_posts(scores), "time_stamp_ms")), zero_cols=("n_posts", "n_positive"))
    share = F.when(F.col("n_posts") > 0, F.col("n_positive") / F.col("n_posts"))
    by_day = Window.orderBy("day")
    return daily.withColumn("share", share).withColumn("change", F.col("share") - F.lag("share").over(by_day))


def sentiment_peaks(scores: DataFrame, k: int = 5) -> DataFrame:
    """Days ranked by absolute day-over-day change of the positive share."""
    changes = daily_share_changes(scores).where(F.col("change").isNotNull())
    order = [F.abs(F.round("change", 9)).desc(), F.col("day").asc()]
    ranked = changes.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rank", "day", "n_posts", "share", "change")


def volume_share_correlation(scores: DataFrame, max_lag: int = 24) -> DataFrame:
    """Pearson correlation of an hour's posts with the positive share ``lag`` hours later, for each lag up to ``max_lag``.

    Hours without posts have volume 0 and no share. Each hour with a share looks
    back ``lag`` hours, so the pairs come from one equi-join of hourly counts.
    Without two different volumes and shares the correlation is null.
    """
    posts = with_epoch(distinct_posts(scores), "time_stamp_ms")
    hours = posts.groupBy(F.floor(F.col("_ms") / times.MS_PER_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("volume"), F.count_if(F.col("prediction") == 1.0).alias("_positive"))
    later = hours.select(
        "hour", (F.col("_positive") / F.col("volume")).alias("share"), F.min("hour").over(Window.partitionBy()).alias("_start"),
        F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"),
    ).withColumn("hour", F.col("hour") - F.col("lag")).where(F.col("hour") >= F.col("_start"))
    pairs = later.join(hours.select("hour", "volume"), "hour", "left").withColumn("volume", F.coalesce("volume", F.lit(0)))
    vary = (F.min("volume") < F.max("volume")) & (F.min("share") < F.max("share"))
    spread = F.stddev_pop("volume") * F.stddev_pop("share")
    correlations = pairs.groupBy("lag").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.when(vary, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop("volume", "share"), spread)))).alias(
            "correlation"),
    )
    lags = scores.sparkSession.range(max_lag + 1).select(F.col("id").cast("int").alias("lag"))
    return lags.join(correlations, "lag", "left").select("lag", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), "correlation")


def accuracy(scores: DataFrame) -> DataFrame:
    """``(n, n_correct, accuracy)`` over distinct checked posts."""
    checked = distinct_posts(scores).where(F.col("label").isNotNull())
    return checked.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"),
    ).select("n", "n_correct", F.try_divide(F.col("n_correct").cast("double"), F.col("n")).alias("accuracy"))


def class_metrics(scores: DataFrame, classes: tuple[float, ...] = (0.0, 1.0)) -> DataFrame:
    """Confusion counts with precision, recall and F1 for each class."""
    checked = distinct_posts(scores).where(F.col("label").isNotNull())
    label, pred = F.col("label"), F.col("prediction")
    counts = checked.agg(
        *[
            F.struct(
                F.lit(c).cast("double").alias("class"),
                F.count_if(label == c).alias("n_label"),
                F.count_if(pred == c).alias("n_predicted"),
                F.count_if((label == c) & (pred == c)).alias("n_correct"),
            ).alias(f"_c{i}")
            for i, c in enumerate(classes)
        ]
    )
    out = counts.select(F.inline(F.array(*[F.col(f"_c{i}") for i in range(len(classes))])))
    precision = F.try_divide(F.col("n_correct").cast("double"), F.col("n_predicted"))
    recall = F.try_divide(F.col("n_correct").cast("double"), F.col("n_label"))
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return (
        out.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", f1)
        .select(F.col("class").cast("double"), "n_label", "n_predicted", "n_correct", "precision", "recall", "f1")
    )


def negativity_cutoffs(scores: DataFrame) -> DataFrame:
    """What reading all posts down to a negative probability finds and misses, per probability of a checked post.

    Posts are counted per probability first, so equal ones stay together and
    only distinct probabilities are sorted. ``recall`` is null without a negative checked post.
    """
    posts = distinct_posts(scores.select("tweet_id", "label", "p_negative")).where(~F.isnan("p_negative"))
    counts = posts.groupBy(F.col("p_negative").alias("cutoff")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("label").isin(0.0, 1.0)).alias("n_checked"),
        F.count_if(F.col("label") == 0.0).alias("n_negative"),
    ).withColumn("_checked", F.col("n_checked") > 0)
    totals = running_totals(counts, [F.col("cutoff").desc()], ["n_posts", "n_checked", "n_negative"])
    negative = totals.agg(F.max("n_negative")).first()[0]
    recall = F.col("n_negative") / F.lit(negative) if negative else F.lit(None).cast("double")
    return totals.where("_checked").select(
        "cutoff", "n_posts", "n_checked", "n_negative", (F.col("n_negative") / F.col("n_checked")).alias("precision"),
        recall.alias("recall"),
    )
