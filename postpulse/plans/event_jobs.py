"""Jobs about what moved the conversation: events, passed-on posts and the accounts behind them,
and the upkeep that goes with it: learned word lists, reading cut-offs and deleted posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import bursts, series, spread, word_lists
from postpulse.plans.common import stopword_list, table
from postpulse.session import new_work_dir
from postpulse.sources import deletions
from postpulse.sources.text_files import write_one_file


def find_event_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Events as bursts of scored posts, with their words and the sentiment before, during and after."""
    return bursts.event_bursts(table(spark, folder, "scores"), stopword_list(spark, folder))


def measure_retweet_spread(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how fast every retweeted post was passed on."""
    return spread.retweet_spread(table(spark, folder, "tweets"))


def score_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts by how far the conversation repeats them."""
    return spread.influence(spread.retweet_links(table(spark, folder, "tweets")))


def negativity_cutoffs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of reading the posts above each negative probability."""
    return series.negativity_cutoffs(table(spark, folder, "scores"))


def learn_word_list_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Learn word lists from the corpus and write them as ``positive.txt`` and ``negative.txt`` under ``out``."""
    out = out or new_work_dir(spark, "word-lists")
    word_lists.learn_word_lists(table(spark, folder, "corpus")).write.parquet(f"{out}/terms")
    terms = spark.read.parquet(f"{out}/terms")
    for polarity in ("positive", "negative"):
        write_one_file(terms.where(F.col("polarity") == polarity).select("term").orderBy("term"), f"{out}/{polarity}.txt")
    return terms


def remove_deleted_posts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the archive's posts without those their authors deleted as a new table of lines, and list them."""
    out = out or f"{new_work_dir(spark, 'kept-posts')}/raw_lines.parquet"
    lines = table(spark, folder, "raw_lines")
    deletions.drop_deleted_posts(lines, deletions.deleted_ids(lines)).write.parquet(out)
    return spark.read.parquet(out).select("file_name", "line_no", "id_str", "text")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; the tests compare each job with its statement.

_FIRST_POSTS = r"""
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(regexp_extract(file_name, '\.([^.]*)$', 1) AS DECIMAL(38,0)),
                                                        file_name) AS copy
  FROM tweets),
posts AS (SELECT * FROM numbered WHERE copy = 1)
"""

RETWEET_SPREAD_SQL = r"""
WITH """ + _FIRST_POSTS + r""",
retweets AS (
  SELECT id, retweeted_status.id_str AS original_id, CAST(timestamp_ms AS BIGINT) AS ms, "user".id AS account,
         coalesce(retweeted_status.extended_tweet.full_text, retweeted_status.text) AS text
  FROM posts WHERE retweeted_status.id_str IS NOT NULL AND regexp_full_match(timestamp_ms, '[0-9]+'))
SELECT original_id, count(*) AS n_retweets, count(DISTINCT account) AS n_accounts,
       make_timestamp_ms(min(ms)) AS first_time, make_timestamp_ms(list_sort(list(ms))[(count(*) + 1) // 2]) AS half_time,
       make_timestamp_ms(max(ms)) AS last_time, list(text ORDER BY id)[1] AS text
FROM retweets GROUP BY original_id
"""

NEGATIVITY_CUTOFFS_SQL = r"""
WITH posts AS (SELECT DISTINCT tweet_id, label, p_negative FROM scores WHERE NOT isnan(p_negative)),
cutoffs AS (SELECT DISTINCT p_negative AS cutoff FROM posts WHERE label IN (0.0, 1.0)),
above AS (
  SELECT cutoff, count(*) AS n_posts, count_if(label IN (0.0, 1.0)) AS n_checked, count_if(label = 0.0) AS n_negative
  FROM cutoffs JOIN posts ON p_negative >= cutoff GROUP BY cutoff)
SELECT cutoff, n_posts, n_checked, n_negative, n_negative / n_checked AS precision,
       n_negative / nullif((SELECT count(*) FROM posts WHERE label = 0.0), 0) AS recall
FROM above
"""

WORD_LISTS_SQL = r"""
WITH rows AS (
  SELECT polarity = 4 AS positive,
         list_distinct(regexp_extract_all(
           lower(replace(array_to_string(list_filter(regexp_extract_all(text, '\S+'), lambda w:
             NOT (starts_with(w, '@') OR starts_with(w, '#') OR contains(w, 'http') OR contains(w, 'www.'))), ' '),
             'İ', 'i' || chr(775))), '[\p{L}0-9_+\-]+')) AS terms
  FROM corpus WHERE polarity IN (0, 4)),
total AS (SELECT count_if(positive)::DOUBLE AS p, count_if(NOT positive)::DOUBLE AS n FROM rows),
counts AS (
  SELECT term, count_if(positive) AS a, count_if(NOT positive) AS b
  FROM (SELECT positive, unnest(terms) AS term FROM rows) GROUP BY term),
tested AS (
  SELECT term, CASE WHEN a / p > b / n THEN 'positive' ELSE 'negative' END AS polarity, a, b,
         (p + n) * (a * (n - b) - b * (p - a)) ** 2 / nullif((a + b) * (p + n - a - b) * p * n, 0) AS chi_squared
  FROM counts, total)
SELECT term, polarity, a AS n_positive, b AS n_negative, chi_squared FROM tested WHERE chi_squared >= 10.83
"""

REMAINING_POSTS_SQL = r"""
WITH objects AS (SELECT file_name, line_no, line FROM raw_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
deleted AS (SELECT line->>'$.delete.status.id_str' AS id_str FROM objects)
SELECT file_name, line_no, line->>'$.id_str' AS id_str, line->>'$.text' AS text
FROM objects
WHERE line->>'$.id_str' IS NOT NULL AND line->>'$.text' IS NOT NULL
  AND NOT EXISTS (FROM deleted d WHERE d.id_str IN (line->>'$.id_str', line->>'$.retweeted_status.id_str'))
"""

EVENT_BURSTS_SQL = r"""
WITH posts AS (
  SELECT DISTINCT tweet_id, CAST(time_stamp_ms AS BIGINT) // 3600000 AS hour, prediction, tweets
  FROM scores WHERE regexp_full_match(time_stamp_ms, '[0-9]+')),
hours AS (SELECT hour, count(*) AS n FROM posts GROUP BY hour),
bursting AS (
  SELECT hour FROM hours h
  WHERE n >= 5 AND hour >= (SELECT min(hour) FROM hours) + 168
    AND n > 2 * (SELECT coalesce(sum(n), 0) FROM hours e WHERE e.hour < h.hour AND e.hour >= h.hour - 168
                                                       AND (h.hour - e.hour) % 24 = 0) / 7),
events AS (
  SELECT min(hour) AS first, max(hour) AS last
  FROM (SELECT hour, hour - row_number() OVER (ORDER BY hour) AS run FROM bursting) GROUP BY run),
measured AS (
  SELECT first, last, count_if(hour BETWEEN first AND last) AS n_posts, count_if(hour < first) AS n_week,
         avg((prediction = 1)::INT) FILTER (hour BETWEEN first - 24 AND first - 1) AS share_before,
         avg((prediction = 1)::INT) FILTER (hour BETWEEN first AND last) AS share_during,
         avg((prediction = 1)::INT) FILTER (hour > last) AS share_after
  FROM events JOIN posts ON hour BETWEEN first - 168 AND last + 24 GROUP BY first, last),
words AS (
  SELECT tweet_id, hour, unnest(list_distinct(regexp_extract_all(
           lower(replace(array_to_string(list_filter(regexp_extract_all(tweets, '\S+'), lambda w:
             NOT (starts_with(w, '@') OR contains(w, 'http') OR contains(w, 'www.'))), ' '), 'İ', 'i' || chr(775))),
           '[A-Za-z0-9_]+'))) AS word
  FROM posts),
excesses AS (
  SELECT first, word,
         round(count_if(hour >= first) / any_value(n_posts)
               - coalesce(count_if(hour < first) / nullif(any_value(n_week), 0), 0), 9) AS excess
  FROM measured JOIN words ON hour BETWEEN first - 168 AND last
  WHERE word NOT IN (SELECT lower(word) FROM stopwords) GROUP BY first, word),
terms AS (
  SELECT first, list(word ORDER BY excess DESC, word)[1:5] AS terms FROM excesses WHERE excess > 0 GROUP BY first)
SELECT make_timestamp_ms(first * 3600000) AS first_hour, make_timestamp_ms(last * 3600000) AS last_hour, n_posts,
       share_before, share_during, share_after, coalesce(terms, []) AS terms
FROM measured LEFT JOIN terms USING (first)
"""
