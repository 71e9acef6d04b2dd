"""Reports over scored posts: accuracy, daily series, rankings and stored copies.

Scores come from an earlier model run; a post scored twice has identical
rows, so reports about posts reduce to one row per ``tweet_id`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions import times
from postpulse.operators import ranking, series
from postpulse.plans.common import table
from postpulse.session import new_work_dir
from postpulse.sources import arff, predictions

SCORE_COLUMNS = ["tweet_id", "time_stamp_ms", "tweets", "label", "prediction", "p_negative", "p_positive"]


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "scores")


def accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Share of checked posts predicted right."""
    return series.accuracy(_scores(spark, folder))


def class_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 per class."""
    return series.class_metrics(_scores(spark, folder))


def daily_sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and positive predictions per UTC day, gaps filled."""
    return series.daily_sentiment(_scores(spark, folder))


def hourly_sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and positive predictions per UTC hour with posts."""
    return series.hourly_sentiment(_scores(spark, folder))


def sentiment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Scored posts in time order, numbered, with their predicted class."""
    posts = series.with_epoch(series.distinct_posts(_scores(spark, folder)), "time_stamp_ms")
    numbered = ranking.global_row_number(posts, [F.col("_ms").asc(), F.col("tweet_id").asc()], "seq")
    return numbered.select(
        F.col("seq").cast("bigint"),
        "tweet_id",
        F.timestamp_seconds(F.floor(F.col("_ms") / 1000)).alias("post_time"),
        "prediction",
    )


def rank_by_negativity(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """Distinct posts ranked by falling negative probability; all of them unless ``k``."""
    posts = series.distinct_posts(_scores(spark, folder))
    order = [F.col("p_negative").desc(), F.col("tweet_id").asc()]
    if k is None:
        ranked = ranking.global_row_number(posts, order, "rank")
    else:
        ranked = ranking.top_n(posts, order, k)
    return ranked.select(F.col("rank").cast("bigint"), "tweet_id", "p_negative", "prediction", "tweets")


def sentiment_peaks_report(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Days with the largest absolute change in positive share."""
    return series.sentiment_peaks(_scores(spark, folder), k)


def volume_sentiment_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether sentiment follows volume: correlation of hourly posts with the positive share up to a day later."""
    return series.volume_share_correlation(_scores(spark, folder))


def negative_peak_tweets(spark: SparkSession, folder: str, days: int = 3, per_day: int = 10) -> DataFrame:
    """The most negative posts of the days where the positive share fell most.

    The day ranking runs on the one-row-per-day table; the chosen days (at
    most ``days`` rows) are broadcast to select posts, and each day's top
    posts are cut per task before the shuffle.
    """
    scores = _scores(spark, folder)
    changes = series.daily_share_changes(scores).where(F.col("change") < 0)
    falls = changes.withColumn(
        "day_rank",
        F.row_number().over(Window.orderBy(F.round("change", 9).asc(), F.col("day").asc())).cast("int"),
    ).where(F.col("day_rank") <= days)
    posts = series.with_epoch(series.distinct_posts(scores), "time_stamp_ms").withColumn("day", times.utc_day(F.col("_ms")))
    chosen = posts.join(F.broadcast(falls.select("day", "day_rank")), "day")
    top = ranking.top_n_per_group(chosen, "day", [F.col("p_negative").desc(), F.col("tweet_id").asc()], per_day)
    return top.select("day_rank", "day", "rank", "tweet_id", "p_negative", "tweets")


def store_predictions(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write every scored row partitioned by UTC day and read the stored table back."""
    target = path or f"{new_work_dir(spark, 'predictions')}/table"
    predictions.write_predictions(predictions.with_day(_scores(spark, folder).select(*SCORE_COLUMNS)), target)
    return predictions.read_predictions(spark, target).select(*SCORE_COLUMNS, "day")


PREDICTION_ATTRIBUTES = [
    ("tweet_id", "numeric"),
    ("time_stamp_ms", "string"),
    ("tweets", "string"),
    ("label", "numeric"),
    ("prediction", "numeric"),
    ("p_negative", "numeric"),
    ("p_positive", "numeric"),
]


PREDICTION_TYPES = {
    "tweet_id": "bigint", "time_stamp_ms": "string", "tweets": "string", "label": "double", "prediction": "double",
    "p_negative": "double", "p_positive": "double",
}


def prediction_arff_lines(scores: DataFrame) -> DataFrame:
    """The prediction ARFF file as ``(line_no, line)``, sorted by falling negative probability."""
    line = F.concat_ws(
        ",",
        arff.integer_value(F.col("tweet_id")),
        arff.quote_string(F.col("time_stamp_ms")),
        arff.quote_string(F.col("tweets")),
        arff.plain_number(F.col("label")),
        arff.plain_number(F.col("prediction")),
        arff.plain_number(F.col("p_negative")),
        arff.plain_number(F.col("p_positive")),
    )
    data = scores.select("p_negative", "tweet_id", line.alias("line"))
    header = arff.header_lines("predictions", PREDICTION_ATTRIBUTES, 1, 0, 0)
    return arff.arff_lines(data, [F.col("p_negative").desc(), F.col("tweet_id").asc(), F.col("line").asc()], header)


def export_predictions_arff(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write all scored rows as one ARFF file and return its lines."""
    lines = prediction_arff_lines(_scores(spark, folder))
    arff.write_arff(lines, path or f"{new_work_dir(spark, 'predictions-arff')}/predictions.arff")
    return lines


def load_predictions_arff(spark: SparkSession, folder: str) -> DataFrame:
    """Write all scored rows as an ARFF file and read it back with the columns' own types."""
    path = f"{new_work_dir(spark, 'predictions-arff')}/all.arff"
    scores = table(spark, folder, "scores").select(*PREDICTION_TYPES)
    arff.write_arff(prediction_arff_lines(scores), path)
    return arff.read_arff(spark, path, list(PREDICTION_TYPES), PREDICTION_TYPES)


# The table it came from.
ALL_PREDICTIONS_SQL = """
SELECT tweet_id, time_stamp_ms, tweets, label, prediction, p_negative, p_positive FROM scores
"""


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; the tests compare each job with its statement.

_DISTINCT_SCORED = r"""
posts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id) AS rn FROM scores) WHERE rn = 1),
timed AS (SELECT *, CAST(time_stamp_ms AS BIGINT) AS ms,
                 DATE '1970-01-01' + CAST(CAST(time_stamp_ms AS BIGINT) // 86400000 AS INTEGER) AS day
          FROM posts WHERE regexp_full_match(time_stamp_ms, '[0-9]+'))
"""

_DAILY_SHARES = _DISTINCT_SCORED + r""",
daily AS (SELECT day, count(*) AS n_posts, count(*) FILTER (WHERE prediction = 1.0) AS n_positive
          FROM timed GROUP BY day),
days AS (SELECT CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
filled AS (SELECT d.day, coalesce(n_posts, 0) AS n_posts, coalesce(n_positive, 0) AS n_positive,
                  CASE WHEN coalesce(n_posts, 0) > 0 THEN n_positive / n_posts END AS share
           FROM days d LEFT JOIN daily USING (day)),
changes AS (SELECT *, share - lag(share) OVER (ORDER BY day) AS change FROM filled)
"""

CHECKED_ACCURACY_SQL = r"""
WITH """ + _DISTINCT_SCORED + r"""
SELECT count(*) AS n, count(*) FILTER (WHERE prediction = label) AS n_correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label) / count(*) END AS accuracy
FROM posts WHERE label IS NOT NULL
"""

PER_CLASS_METRICS_SQL = r"""
WITH """ + _DISTINCT_SCORED + r""",
checked AS (SELECT * FROM posts WHERE label IS NOT NULL),
c AS (
  SELECT cls AS class,
         count(*) FILTER (WHERE label = cls) AS n_label,
         count(*) FILTER (WHERE prediction = cls) AS n_predicted,
         count(*) FILTER (WHERE label = cls AND prediction = cls) AS n_correct
  FROM (SELECT unnest([0.0, 1.0]) AS cls) k LEFT JOIN checked ON true
  GROUP BY cls),
m AS (SELECT *, CASE WHEN n_predicted > 0 THEN n_correct / n_predicted END AS precision,
                CASE WHEN n_label > 0 THEN n_correct / n_label END AS recall FROM c)
SELECT class, n_label, n_predicted, n_correct, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

DAILY_POSITIVES_SQL = r"""
WITH """ + _DAILY_SHARES + r"""
SELECT day, n_posts, n_positive FROM filled
"""

HOURLY_POSITIVES_SQL = r"""
WITH """ + _DISTINCT_SCORED + r"""
SELECT make_timestamp((ms - ms % 3600000) * 1000) AS hour, count(*) AS n_posts,
       count(*) FILTER (WHERE prediction = 1.0) AS n_positive
FROM timed GROUP BY 1
"""

TIMELINE_SQL = r"""
WITH """ + _DISTINCT_SCORED + r"""
SELECT row_number() OVER (ORDER BY ms, tweet_id) AS seq, tweet_id,
       make_timestamp(ms // 1000 * 1000000) AS post_time, prediction
FROM timed
"""

NEGATIVITY_RANKING_SQL = r"""
WITH """ + _DISTINCT_SCORED + r"""
SELECT row_number() OVER (ORDER BY p_negative DESC, tweet_id) AS rank, tweet_id, p_negative, prediction, tweets
FROM posts
"""

SHARE_PEAKS_SQL = r"""
WITH """ + _DAILY_SHARES + r"""
SELECT CAST(row_number() OVER (ORDER BY abs(round(change, 9)) DESC, day) AS INTEGER) AS rank,
       day, n_posts, share, change
FROM changes WHERE change IS NOT NULL
QUALIFY rank <= 5
"""

NEGATIVE_PEAK_POSTS_SQL = r"""
WITH """ + _DAILY_SHARES + r""",
falls AS (SELECT day, CAST(row_number() OVER (ORDER BY round(change, 9), day) AS INTEGER) AS day_rank
          FROM changes WHERE change < 0 QUALIFY day_rank <= 3)
SELECT f.day_rank, t.day,
       CAST(row_number() OVER (PARTITION BY t.day ORDER BY t.p_negative DESC, t.tweet_id) AS INTEGER) AS rank,
       t.tweet_id, t.p_negative, t.tweets
FROM timed t JOIN falls f USING (day)
QUALIFY rank <= 10
"""

VOLUME_SHARE_CORRELATION_SQL = r"""
WITH """ + _DISTINCT_SCORED + r""",
hours AS (SELECT ms // 3600000 AS hour, count(*) AS n, count(*) FILTER (WHERE prediction = 1.0) / count(*) AS share
          FROM timed GROUP BY 1),
lags AS (SELECT CAST(unnest(range(0, 25)) AS INTEGER) AS lag),
pairs AS (SELECT lag, coalesce(v.n, 0) AS volume, s.share
          FROM lags CROSS JOIN hours s LEFT JOIN hours v ON v.hour = s.hour - lag
          WHERE s.hour - lag >= (SELECT min(hour) FROM hours))
SELECT lag, count(share) AS n_pairs,
       CASE WHEN min(volume) < max(volume) AND min(share) < max(share) THEN corr(volume, share) END AS correlation
FROM lags LEFT JOIN pairs USING (lag) GROUP BY lag
"""

STORED_PREDICTIONS_SQL = r"""
SELECT tweet_id, time_stamp_ms, tweets, label, prediction, p_negative, p_positive,
       CASE WHEN regexp_full_match(time_stamp_ms, '[0-9]+')
            THEN DATE '1970-01-01' + CAST(CAST(time_stamp_ms AS BIGINT) // 86400000 AS INTEGER) END AS day
FROM scores
"""
