"""Honouring delete notices: an archive without the posts that their authors have deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.sources.archive import STRICT_JSON, is_one_json_value

_FIELDS = "id_str STRING, text STRING, retweeted_status STRUCT<id_str: STRING>, delete STRUCT<status: STRUCT<id_str: STRING>>"


def _parsed(lines: DataFrame) -> DataFrame:
    """``lines`` with the fields in ``_post``, for lines that are one JSON object."""
    whole = F.col("line").rlike("^\\s*\\{") & is_one_json_value(F.col("line"))
    return lines.where(whole).withColumn("_post", F.from_json("line", _FIELDS, STRICT_JSON))


def deleted_ids(lines: DataFrame) -> DataFrame:
    """``id_str`` of every post that a delete notice among the archive lines names, once each."""
    line = F.col("line")
    notices = lines.where(line.contains("delete") | line.contains("\\u00"))  # spares parsing the others; a key may be escaped
    return _parsed(notices).select(F.col("_post.delete.status.id_str").alias("id_str")).where(F.col("id_str").isNotNull()).distinct()


def drop_deleted_posts(lines: DataFrame, deleted: DataFrame) -> DataFrame:
    """The archive's post lines without deleted posts and retweets of them, with ``id_str`` and ``text`` added.

    ``deleted`` has one row per ``id_str``. Lines without a post are left out,
    delete notices among them, so keep ``deleted`` to apply it again.
    """
    post = F.col("_post")
    posts = _parsed(lines).withColumns({"id_str": post["id_str"], "text": post["text"]}).where(
        F.col("id_str").isNotNull() & F.col("text").isNotNull())
    # Most posts repeat no other. They look for their own id again, so that they don't meet in one task as nulls would.
    posts = posts.withColumn("_repeated", F.coalesce(post["retweeted_status"]["id_str"], "id_str")).drop("_post")
    kept = posts.join(deleted, "id_str", "left_anti")
    return kept.join(deleted.select(F.col("id_str").alias("_repeated")), "_repeated", "left_anti").drop("_repeated")
