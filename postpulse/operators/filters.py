"""Row filters and projections over posts and the labelled corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.sources.archive import SEARCH_FIELDS, searchable_text


def matched_keywords(keywords: Sequence[str], fields: tuple[str, ...] = SEARCH_FIELDS, post: Column | None = None) -> Column:
    """Sorted distinct lower-cased keywords found in a post's searchable text.

    Matching is a case-insensitive substring test; a keyword with a space
    matches only with that space. ``keywords`` is a small tracked list, so each
    keyword becomes one ``contains`` inside generated code. ``post`` names a
    struct holding the post's fields (default: top-level columns).
    """
    hay = searchable_text(post, fields=fields)
    lowered = sorted({k.lower() for k in keywords if k})
    if not lowered:
        return F.array().cast("array<string>")
    hits = F.array(*[F.when(hay.contains(F.lit(k)), F.lit(k)) for k in lowered])
    return F.array_compact(hits)


def filter_keywords(tweets: DataFrame, keywords: Sequence[str], fields: tuple[str, ...] = SEARCH_FIELDS) -> DataFrame:
    """Posts mentioning any keyword, with the keywords they matched."""
    return tweets.withColumn("matched", matched_keywords(keywords, fields)).where(F.size("matched") > 0)


def drop_retweets(tweets: DataFrame) -> DataFrame:
    """Original posts only: a retweet is a row that carries ``retweeted_status``.

    The ``retweeted`` flag is not used: the source sets it false for retweets.
    """
    return tweets.where(F.col("retweeted_status").isNull())


def filter_min_length(df: DataFrame, column: str = "text", min_chars: int = 2) -> DataFrame:
    """Rows whose text has at least ``min_chars`` characters (white space counts)."""
    return df.where(F.length(column) >= min_chars)


def project_labeled(corpus: DataFrame, classes: Sequence[int] = (0, 4)) -> DataFrame:
    """``(id, label, text)`` for rows whose polarity is one of ``classes``.

    ``label`` is the polarity's position in ``classes`` as a double, the class
    index MLlib classifiers predict.
    """
    positions = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("polarity"))
    return (
        corpus.withColumn("_pos", positions)
        .where(F.col("_pos") > 0)
        .select("id", (F.col("_pos") - 1).cast("double").alias("label"), "text")
    )


def class_label(polarity: Column, classes: Sequence[int] = (0, 4)) -> Column:
    """Class index of a polarity (null outside ``classes``)."""
    pos = F.array_position(F.array(*[F.lit(c) for c in classes]), polarity)
    return F.when(pos > 0, (pos - 1).cast("double"))
