"""Jobs over the archived posts: cleaning, selection, labels and daily volumes.

Posts are delivered more than once, so reports that count posts first keep
each id's first delivery (:func:`postpulse.operators.dedupe.first_delivery`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.functions import times
from postpulse.operators import dedupe, filters, labeling, ranking, series
from postpulse.operators.sketches import approx_distinct_by_day, heavy_hitters_by_day
from postpulse.plans.common import keyword_list, replace_rule_list, stopword_list, table
from postpulse.sources.archive import OWN_AND_QUOTED_FIELDS, full_text, searchable_text


def _tweets(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "tweets")


def _with_text(spark: SparkSession, folder: str) -> DataFrame:
    return _tweets(spark, folder).where(F.col("text").isNotNull())


def keep_alpha_tokens_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Alphabetic lower-case tokens of each post, without ``RT`` and digit words."""
    return _with_text(spark, folder).select("id", "file_name", tx.alpha_tokens("text").alias("tokens"))


def clean_export_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Post text through the archive cleaner."""
    stop = stopword_list(spark, folder)
    return _with_text(spark, folder).select("id", "file_name", tx.clean_export_text(F.col("text"), stop).alias("out"))


def clean_export_archive_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Post text through the archive cleaner in its literal form (older quirks kept)."""
    stop = stopword_list(spark, folder)
    return _with_text(spark, folder).select("id", "file_name", tx.clean_export_text(F.col("text"), stop, literal=True).alias("out"))


def replace_substrings_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Post text rewritten by the ordered replacement rules."""
    rules = replace_rule_list(spark, folder)
    return _with_text(spark, folder).select("id", "file_name", tx.replace_substrings(F.col("text"), rules).alias("out"))


def normalize_created_at_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``created_at`` as a UTC minute stamp ``dd-MM-yyyy-HH:mm``."""
    return _tweets(spark, folder).select("id", "file_name", "created_at", times.normalize_created_at("created_at").alias("time_stamp"))


def event_time_archive(spark: SparkSession, folder: str) -> DataFrame:
    """``timestamp_ms`` as a timestamp cut to the second."""
    return _tweets(spark, folder).select("id", "file_name", times.event_time("timestamp_ms").alias("event_time"))


def drop_retweets_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Original posts only."""
    return filters.drop_retweets(_tweets(spark, folder)).select("id", "file_name", "text")


def filter_keywords_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Posts mentioning a tracked keyword in any of their texts."""
    kws = keyword_list(spark, folder)
    return filters.filter_keywords(_tweets(spark, folder), kws).select("id", "file_name", "text", "matched")


def dedupe_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id: its first delivery and the number of copies."""
    return dedupe.dedupe_tweets(_tweets(spark, folder))


def _ranked_newest(candidates: DataFrame, n: int) -> DataFrame:
    ms = times.epoch_ms("timestamp_ms")
    picked = candidates.withColumn("_ms", ms).where(F.col("_ms").isNotNull())
    top = ranking.top_n(picked, [F.col("_ms").desc(), F.col("id").asc()], n)
    return top.select(
        "rank",
        "id",
        F.timestamp_millis("_ms").alias("post_time"),
        F.col("screen_name"),
        "text",
    )


def first_n_archive(spark: SparkSession, folder: str, n: int = 900) -> DataFrame:
    """The ``n`` newest distinct posts, numbered from 1."""
    tweets = _tweets(spark, folder).select("id", "file_name", "timestamp_ms", "text", F.col("user.screen_name").alias("screen_name"))
    first = dedupe.first_delivery(tweets.where(times.epoch_ms("timestamp_ms").isNotNull()))
    return _ranked_newest(first, n).select("rank", "id", "post_time", "screen_name", "text")


def search_archive(spark: SparkSession, folder: str, keyword: str = "SpringOpen", n: int = 900) -> DataFrame:
    """Up to ``n`` distinct original posts mentioning ``keyword``, newest first."""
    tweets = filters.drop_retweets(_tweets(spark, folder))
    matching = filters.filter_keywords(tweets, [keyword], OWN_AND_QUOTED_FIELDS)
    matching = matching.where(times.epoch_ms("timestamp_ms").isNotNull()).select(
        "id", "file_name", "timestamp_ms", "text", F.col("user.screen_name").alias("screen_name")
    )
    first = dedupe.first_delivery(matching)
    return _ranked_newest(first, n).select("rank", "id", "screen_name", "post_time", "text")


def _first_posts(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return dedupe.first_delivery(_tweets(spark, folder), columns)


def label_by_emoticon_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Emoticon counts and label of each distinct post's raw text."""
    posts = _first_posts(spark, folder, ["file_name", "text"])
    labelled = labeling.label_by_emoticon(posts, table(spark, folder, "emoticons"))
    return labelled.select("id", "n_pos", "n_neg", "label")


def label_by_lexicon_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Word-list counts and label of each distinct post's full text."""
    posts = _first_posts(spark, folder, ["file_name", "text", "extended_tweet"])
    labelled = labeling.label_by_lexicon(posts, table(spark, folder, "lexicon"))
    return labelled.select("id", "n_pos", "n_neg", "label")


# The same labels in SQL.
SUBSTRING_LABELS_SQL = r"""
WITH posts AS (
    SELECT id, lower(coalesce(extended_tweet.full_text, text, '')) AS t FROM tweets
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(regexp_extract(file_name, '[^.]*$') AS HUGEINT), file_name) = 1
),
terms AS (SELECT DISTINCT lower(trim(term, ' 	

')) AS term, polarity FROM lexicon WHERE trim(term, ' 	

') <> ''),
hits AS (
    SELECT id, count(*) FILTER (WHERE polarity = 'positive') AS p, count(*) FILTER (WHERE polarity = 'negative') AS n
    FROM posts JOIN terms ON contains(t, term) GROUP BY id
)
SELECT id, coalesce(p, 0), coalesce(n, 0), CASE WHEN p > n THEN 'pos' WHEN n > p THEN 'neg' END
FROM posts LEFT JOIN hits USING (id)
"""


def label_by_substring_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of each distinct post by word-list terms anywhere in its full text."""
    posts = _first_posts(spark, folder, ["file_name", "text", "extended_tweet"])
    return labeling.label_by_substring(posts, table(spark, folder, "lexicon")).select("id", "n_pos", "n_neg", "label")


def weak_label_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Weak label of each distinct post: emoticons first, word lists second."""
    posts = _first_posts(spark, folder, ["file_name", "text", "extended_tweet"])
    labelled = labeling.weak_label(posts, table(spark, folder, "emoticons"), table(spark, folder, "lexicon"))
    return labelled.select("id", "source", "label")


def _dated_posts(spark: SparkSession, folder: str, *columns: str, **computed: Column) -> DataFrame:
    """First deliveries with their UTC day, carrying ``columns`` and what is ``computed`` from each post.

    Values are computed before the shuffle by id, so only they travel, not the fields they come from.
    """
    tweets = _tweets(spark, folder).where(times.epoch_ms("timestamp_ms").isNotNull()).withColumns(computed)
    first = dedupe.first_delivery(tweets, ["timestamp_ms", *columns, *computed])
    return first.withColumn("day", times.utc_day(times.epoch_ms("timestamp_ms")))


def keyword_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct matching posts and retweets per keyword and UTC day.

    Each post is matched against the small keyword list inside its row, and
    only its matches are carried on to de-duplication and counting.
    """
    kws = keyword_list(spark, folder)

    def found(hay: Column) -> Column:
        return F.array_compact(F.array(*[F.when(hay.contains(F.lit(k.lower())), F.lit(k)) for k in kws]))

    hits = F.transform(F.array(searchable_text()), found)[0]  # the text is put together once, not per keyword
    posts = _dated_posts(spark, folder, is_retweet=F.col("retweeted_status").isNotNull(), hits=hits)
    exploded = posts.select("day", "is_retweet", F.explode("hits").alias("keyword"))
    return exploded.groupBy("keyword", "day").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if("is_retweet").alias("n_retweets")
    ).select("keyword", "day", "n_posts", "n_retweets")


def lexicon_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts per UTC day judged positive or negative by the word lists."""
    posts = _dated_posts(spark, folder, "text", "extended_tweet")
    labelled = labeling.label_by_lexicon(posts, table(spark, folder, "lexicon"))
    daily = labelled.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("label") == "pos").alias("n_positive"),
        F.count_if(F.col("label") == "neg").alias("n_negative"),
    )
    filled = series.fill_days(daily, zero_cols=("n_posts", "n_positive", "n_negative"))
    share = F.when(F.col("n_posts") > 0, F.col("n_positive") / F.col("n_posts"))
    return filled.select("day", "n_posts", "n_positive", "n_negative", share.alias("pos_share"))


def mention_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per mentioned account: distinct posts that mention it, and how many of them the word lists judge positive or negative.

    Only a post's handles travel beyond the word-list sum. Counts are partial
    before the shuffle, so an account that most posts mention is no hot key.
    """
    tweets = _tweets(spark, folder).withColumn("full_text", full_text())
    posts = dedupe.first_delivery(tweets, ["full_text"]).where(F.col("full_text").isNotNull())
    posts = posts.withColumn("handles", tx.mentioned_handles("full_text")).where(F.size("handles") > 0)
    counted = labeling.lexicon_counts(posts, F.col("full_text"), table(spark, folder, "lexicon"), keep=["handles"])
    return counted.select(F.explode("handles").alias("handle"), "n_pos", "n_neg").groupBy("handle").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("n_pos") > F.col("n_neg")).alias("n_positive"),
        F.count_if(F.col("n_neg") > F.col("n_pos")).alias("n_negative"),
    )


def retweet_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: posts, retweets, quotes and the retweet share."""
    is_rt = F.col("retweeted_status").isNotNull()
    is_quote = ~is_rt & F.col("quoted_status").isNotNull()
    posts = _dated_posts(spark, folder, is_retweet=is_rt, is_quote=is_quote)
    daily = posts.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if("is_retweet").alias("n_retweets"), F.count_if("is_quote").alias("n_quotes")
    )
    return daily.select("day", "n_posts", "n_retweets", "n_quotes", (F.col("n_retweets") / F.col("n_posts")).alias("retweet_share"))


def _day_terms(spark: SparkSession, folder: str) -> DataFrame:
    stop = stopword_list(spark, folder)
    posts = _dated_posts(spark, folder, "text").where(F.col("text").isNotNull())
    return posts.select("day", F.explode(tx.clean_export_tokens(F.col("text"), stop)).alias("term"))


def top_terms_by_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent cleaned terms of each UTC day, ties by term."""
    counts = _day_terms(spark, folder).groupBy("day", "term").agg(F.count(F.lit(1)).alias("n"))
    top = ranking.top_n_per_group(counts, "day", [F.col("n").desc(), F.col("term").asc()], k)
    return top.select("day", "rank", "term", "n")


def top_hashtags_by_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` hashtags carried by the most distinct posts each UTC day, ties by hashtag.

    A hashtag is ``#`` followed by a run of ASCII letters, digits and
    underscore, lower-cased; a post counts once per hashtag. Counting is a
    partial-then-final aggregate per (day, hashtag) and each day's top ``k``
    are cut per task before the final shuffle.
    """
    posts = _dated_posts(spark, folder, "text").where(F.col("text").isNotNull())
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit("#([A-Za-z0-9_]+)"), 1), F.lower))
    counts = (
        posts.select("day", F.explode(tags).alias("hashtag"))
        .groupBy("day", "hashtag")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    top = ranking.top_n_per_group(counts, "day", [F.col("n_posts").desc(), F.col("hashtag").asc()], k)
    return top.select("day", "rank", "hashtag", "n_posts")


def approx_top_terms_by_day(spark: SparkSession, folder: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Terms above ``support`` of a day's term occurrences, with counts within ``error``."""
    return heavy_hitters_by_day(_day_terms(spark, folder), support=support, error=error)


def approx_distinct_posts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and an estimate of distinct post ids per UTC day."""
    tweets = _tweets(spark, folder).withColumn("_ms", times.epoch_ms("timestamp_ms")).where(F.col("_ms").isNotNull())
    return approx_distinct_by_day(tweets.withColumn("day", times.utc_day(F.col("_ms"))), "id")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; the tests compare each job with its statement. The first
# delivery of a post is its row in the file with the smallest arrival number
# (after the last dot of the name), then the smallest name.

_FIRST_DELIVERY = r"""
row_number() OVER (PARTITION BY id
                   ORDER BY TRY_CAST(regexp_extract(file_name, '\.([^.]*)$', 1) AS DECIMAL(38,0)), file_name)
"""

_HAYSTACK = r"""
lower(concat_ws(chr(0), text, extended_tweet.full_text, quoted_status.text, quoted_status.extended_tweet.full_text,
                retweeted_status.text, retweeted_status.extended_tweet.full_text))
"""

ALPHA_TOKENS_SQL = r"""
SELECT id, file_name,
       list_transform(list_filter(regexp_extract_all(text, '[A-Za-z0-9_]+'),
                                  lambda r: r <> 'RT' AND NOT regexp_matches(r, '[0-9_]')), lambda r: lower(r)) AS tokens
FROM tweets WHERE text IS NOT NULL
"""

EXPORT_CLEANED_SQL = r"""
WITH sw AS (SELECT list(lower(word)) AS words FROM stopwords),
kept AS (
  SELECT id, file_name,
         array_to_string(list_filter(regexp_extract_all(text, '\S+'),
             lambda w: NOT (starts_with(w, '@') OR contains(w, 'http') OR contains(w, 'www.'))), ' ') AS t
  FROM tweets WHERE text IS NOT NULL)
SELECT id, file_name,
       array_to_string(list_filter(list_transform(list_filter(regexp_extract_all(t, '[A-Za-z0-9_]+'),
                                   lambda r: r <> 'RT' AND NOT regexp_matches(r, '[0-9_]')), lambda r: lower(r)),
                                   lambda r: NOT list_contains(sw.words, r)), ' ') AS out
FROM kept, sw
"""

EXPORT_CLEANED_LITERAL_SQL = r"""
WITH sw AS (SELECT list(lower(word)) AS words FROM stopwords),
kept AS (
  SELECT id, file_name,
         list_filter(list_transform(list_filter(regexp_extract_all(text, '[A-Za-z0-9_]+'),
                                    lambda r: r <> 'RT' AND regexp_full_match(r, '[A-Za-z]+')), lambda r: lower(r)),
                     lambda r: NOT list_contains(sw.words, r)) AS words
  FROM tweets, sw WHERE text IS NOT NULL)
SELECT id, file_name, array_to_string(list_transform(words, lambda w: w || ' '), '') AS out FROM kept
"""

REWRITTEN_TEXT_SQL = r"""
WITH RECURSIVE rules AS (
  SELECT CAST(row_number() OVER (ORDER BY rule_no) AS INTEGER) AS k, find, replace_with FROM replace_rules),
posts AS (SELECT row_number() OVER () AS rid, id, file_name, text FROM tweets WHERE text IS NOT NULL),
steps AS (
  SELECT rid, 0 AS k, text AS out FROM posts
  UNION ALL
  SELECT s.rid, s.k + 1, replace(s.out, r.find, r.replace_with)
  FROM steps s JOIN rules r ON r.k = s.k + 1)
SELECT p.id, p.file_name, s.out
FROM posts p JOIN steps s ON s.rid = p.rid
WHERE s.k = (SELECT count(*) FROM rules)
"""

MINUTE_STAMPS_SQL = r"""
SELECT id, file_name, created_at,
       CASE WHEN regexp_full_match(created_at, '[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
            THEN strftime(timezone('UTC', try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y')), '%d-%m-%Y-%H:%M')
       END AS time_stamp
FROM tweets
"""

EVENT_TIMES_SQL = r"""
SELECT id, file_name,
       CASE WHEN regexp_full_match(timestamp_ms, '[0-9]+')
            THEN make_timestamp(CAST(timestamp_ms AS BIGINT) // 1000 * 1000000) END AS event_time
FROM tweets
"""

ORIGINAL_POSTS_SQL = r"""
SELECT id, file_name, text FROM tweets WHERE retweeted_status IS NULL
"""

KEYWORD_MATCHES_SQL = r"""
WITH kw AS (SELECT list(DISTINCT lower(keyword)) AS words FROM keywords),
m AS (
  SELECT id, file_name, text,
         list_sort(list_filter(kw.words, lambda k: contains(""" + _HAYSTACK + r""", k))) AS matched
  FROM tweets, kw)
SELECT * FROM m WHERE len(matched) > 0
"""

FIRST_DELIVERIES_SQL = r"""
SELECT id, file_name, created_at, timestamp_ms, text, "user".screen_name AS screen_name, n_copies
FROM (SELECT *, """ + _FIRST_DELIVERY + r""" AS rn, count(*) OVER (PARTITION BY id) AS n_copies FROM tweets)
WHERE rn = 1
"""

NEWEST_POSTS_SQL = r"""
WITH first AS (
  SELECT * FROM (SELECT *, """ + _FIRST_DELIVERY + r""" AS rn FROM tweets
                 WHERE regexp_full_match(timestamp_ms, '[0-9]+'))
  WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY CAST(timestamp_ms AS BIGINT) DESC, id) AS INTEGER) AS rank, id,
       make_timestamp(CAST(timestamp_ms AS BIGINT) * 1000) AS post_time, "user".screen_name AS screen_name, text
FROM first
QUALIFY rank <= 900
"""

KEYWORD_SEARCH_SQL = r"""
WITH m AS (
  SELECT * FROM tweets
  WHERE retweeted_status IS NULL AND regexp_full_match(timestamp_ms, '[0-9]+')
    AND contains(lower(concat_ws(chr(0), text, extended_tweet.full_text, quoted_status.text,
                                 quoted_status.extended_tweet.full_text)), 'springopen')),
first AS (SELECT * FROM (SELECT *, """ + _FIRST_DELIVERY + r""" AS rn FROM m) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY CAST(timestamp_ms AS BIGINT) DESC, id) AS INTEGER) AS rank, id,
       "user".screen_name AS screen_name, make_timestamp(CAST(timestamp_ms AS BIGINT) * 1000) AS post_time, text
FROM first
QUALIFY rank <= 900
"""

EMOTICON_LABELS_SQL = r"""
WITH e AS (SELECT list(symbol) FILTER (WHERE polarity = 'positive') AS pos,
                  list(symbol) FILTER (WHERE polarity = 'negative') AS neg FROM emoticons),
first AS (SELECT * FROM (SELECT *, """ + _FIRST_DELIVERY + r""" AS rn FROM tweets) WHERE rn = 1),
c AS (
  SELECT id,
         CAST(len(list_filter(regexp_extract_all(coalesce(text, ''), '\S+'), lambda w: list_contains(e.pos, w))) AS INTEGER) AS n_pos,
         CAST(len(list_filter(regexp_extract_all(coalesce(text, ''), '\S+'), lambda w: list_contains(e.neg, w))) AS INTEGER) AS n_neg
  FROM first, e)
SELECT id, n_pos, n_neg,
       CASE WHEN n_pos > n_neg THEN 'pos' WHEN n_neg > n_pos THEN 'neg' END AS label
FROM c
"""

_LEXICON_COUNTS = r"""
terms AS (SELECT lower(trim(term)) AS term,
                 max(CASE WHEN polarity = 'positive' THEN 1 ELSE 0 END) AS is_pos,
                 max(CASE WHEN polarity = 'negative' THEN 1 ELSE 0 END) AS is_neg
          FROM lexicon WHERE lower(trim(term)) <> '' GROUP BY 1),
toks AS (SELECT id, unnest(regexp_extract_all(lower(replace(coalesce(extended_tweet.full_text, text, ''), 'İ', 'i' || chr(775))),
                                              '[\p{L}\p{Nd}_+\-]+')) AS term FROM first),
hits AS (SELECT id, CAST(sum(is_pos) AS INTEGER) AS n_pos, CAST(sum(is_neg) AS INTEGER) AS n_neg
         FROM toks JOIN terms USING (term) GROUP BY id),
counted AS (SELECT f.*, coalesce(h.n_pos, 0) AS n_pos, coalesce(h.n_neg, 0) AS n_neg
            FROM first f LEFT JOIN hits h USING (id))
"""

FIRST_POSTS_WITH_COUNTS_CTES = r"""
first AS (SELECT * FROM (SELECT *, """ + _FIRST_DELIVERY + r""" AS rn FROM tweets) WHERE rn = 1),
""" + _LEXICON_COUNTS

LEXICON_LABELS_SQL = r"""
WITH """ + FIRST_POSTS_WITH_COUNTS_CTES + r"""
SELECT id, n_pos, n_neg, CASE WHEN n_pos > n_neg THEN 'pos' WHEN n_neg > n_pos THEN 'neg' END AS label
FROM counted
"""

MENTION_SENTIMENT_SQL = r"""
WITH """ + FIRST_POSTS_WITH_COUNTS_CTES + r""",
mentions AS (
  SELECT DISTINCT id, n_pos, n_neg, lower(unnest(regexp_extract_all(
      coalesce(extended_tweet.full_text, text), '(^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 2))) AS handle
  FROM counted)
SELECT handle, count(*) AS n_posts, count(*) FILTER (WHERE n_pos > n_neg) AS n_positive,
       count(*) FILTER (WHERE n_neg > n_pos) AS n_negative
FROM mentions GROUP BY handle
"""

WEAK_LABELS_SQL = r"""
WITH """ + FIRST_POSTS_WITH_COUNTS_CTES + r""",
e AS (SELECT list(symbol) FILTER (WHERE polarity = 'positive') AS pos,
             list(symbol) FILTER (WHERE polarity = 'negative') AS neg FROM emoticons),
both_counts AS (
  SELECT id, n_pos, n_neg,
         len(list_filter(regexp_extract_all(coalesce(text, ''), '\S+'), lambda w: list_contains(e.pos, w))) AS e_pos,
         len(list_filter(regexp_extract_all(coalesce(text, ''), '\S+'), lambda w: list_contains(e.neg, w))) AS e_neg
  FROM counted, e)
SELECT id,
       CASE WHEN e_pos <> e_neg THEN 'emoticon' WHEN n_pos <> n_neg THEN 'lexicon' END AS source,
       CASE WHEN e_pos > e_neg THEN 'pos' WHEN e_neg > e_pos THEN 'neg'
            WHEN n_pos > n_neg THEN 'pos' WHEN n_neg > n_pos THEN 'neg' END AS label
FROM both_counts
"""

_DATED_FIRST = r"""
first AS (
  SELECT *, DATE '1970-01-01' + CAST(CAST(timestamp_ms AS BIGINT) // 86400000 AS INTEGER) AS day
  FROM (SELECT *, """ + _FIRST_DELIVERY + r""" AS rn FROM tweets WHERE regexp_full_match(timestamp_ms, '[0-9]+'))
  WHERE rn = 1)
"""

KEYWORD_DAILY_SQL = r"""
WITH """ + _DATED_FIRST + r""",
m AS (SELECT k.keyword, f.day, f.retweeted_status IS NOT NULL AS rt
      FROM first f JOIN keywords k ON contains(""" + _HAYSTACK + r""", lower(k.keyword)))
SELECT keyword, day, count(*) AS n_posts, count(*) FILTER (WHERE rt) AS n_retweets
FROM m GROUP BY keyword, day
"""

LEXICON_DAILY_SQL = r"""
WITH """ + _DATED_FIRST + r""",
""" + _LEXICON_COUNTS + r""",
daily AS (SELECT day, count(*) AS n_posts, count(*) FILTER (WHERE n_pos > n_neg) AS n_positive,
                 count(*) FILTER (WHERE n_neg > n_pos) AS n_negative
          FROM counted GROUP BY day),
days AS (SELECT CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM daily)
SELECT d.day, coalesce(n_posts, 0) AS n_posts, coalesce(n_positive, 0) AS n_positive,
       coalesce(n_negative, 0) AS n_negative,
       CASE WHEN coalesce(n_posts, 0) > 0 THEN n_positive / n_posts END AS pos_share
FROM days d LEFT JOIN daily USING (day)
"""

RETWEET_SHARE_SQL = r"""
WITH """ + _DATED_FIRST + r"""
SELECT day, count(*) AS n_posts,
       count(*) FILTER (WHERE retweeted_status IS NOT NULL) AS n_retweets,
       count(*) FILTER (WHERE retweeted_status IS NULL AND quoted_status IS NOT NULL) AS n_quotes,
       count(*) FILTER (WHERE retweeted_status IS NOT NULL) / count(*) AS retweet_share
FROM first GROUP BY day
"""

_DAY_TERMS = r"""
sw AS (SELECT list(lower(word)) AS words FROM stopwords),
kept AS (
  SELECT day, array_to_string(list_filter(regexp_extract_all(text, '\S+'),
             lambda w: NOT (starts_with(w, '@') OR contains(w, 'http') OR contains(w, 'www.'))), ' ') AS t
  FROM first WHERE text IS NOT NULL),
day_terms AS (
  SELECT day, unnest(list_filter(list_transform(list_filter(regexp_extract_all(t, '[A-Za-z0-9_]+'),
                     lambda r: r <> 'RT' AND NOT regexp_matches(r, '[0-9_]')), lambda r: lower(r)),
                     lambda r: NOT list_contains(sw.words, r))) AS term
  FROM kept, sw)
"""

TOP_DAY_TERMS_SQL = r"""
WITH """ + _DATED_FIRST + r""",
""" + _DAY_TERMS + r""",
counts AS (SELECT day, term, count(*) AS n FROM day_terms GROUP BY day, term)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
FROM counts
QUALIFY rank <= 10
"""

TOP_DAY_HASHTAGS_SQL = r"""
WITH """ + _DATED_FIRST + r""",
tags AS (
  SELECT day, unnest(list_distinct(list_transform(regexp_extract_all(text, '#([A-Za-z0-9_]+)', 1),
                                                  lambda t: lower(t)))) AS hashtag
  FROM first WHERE text IS NOT NULL),
counts AS (SELECT day, hashtag, count(*) AS n_posts FROM tags GROUP BY day, hashtag)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n_posts DESC, hashtag) AS INTEGER) AS rank, hashtag, n_posts
FROM counts
QUALIFY rank <= 10
"""
