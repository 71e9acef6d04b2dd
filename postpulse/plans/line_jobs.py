"""Jobs over raw archive lines: parsing, quarantine, cleaning, ARFF export, merging.

``raw_lines`` holds every archive line as written, with its file and line
number. The cleaning job parses once, then writes the cleaned relation as
ARFF, the bad lines with their reasons and the per-file bad-line counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.functions import times
from postpulse.operators import merge
from postpulse.plans.common import stopword_list, table
from postpulse.session import checkpoint_root, new_work_dir, use_utc
from postpulse.sources import archive, arff

CLEAN_ATTRIBUTES = [("id", "string"), ("time_stamp", "string"), ("tweet", "string")]


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "raw_lines").select("file_name", "line_no", "line")


def read_archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Posts parsed from archive lines with the declared schema."""
    return archive.read_tweets(_lines(spark, folder))


def bad_line_reasons(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every archive line with the reason it cannot be used (null when it can).

    One pass stores the lines apart: the good ones under ``kind=good`` of the
    output folder, the bad ones with their reasons under ``kind=bad``.
    """
    out = f"{out_dir or new_work_dir(spark, 'split-lines')}/lines"
    kind = F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("bad")).alias("kind")
    parsed = archive.parse_lines(_lines(spark, folder)).select("file_name", "line_no", "line", "reason", kind)
    parsed.write.mode("error").partitionBy("kind").parquet(out)
    return spark.read.schema(parsed.schema).parquet(out).select("file_name", "line_no", "reason")


def bad_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and bad lines per archive file, plus a total row."""
    return archive.record_counts(archive.parse_lines(_lines(spark, folder)))


def first_line_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Text and time of the first non-trivial line of each archive file."""
    return archive.first_line_per_file(_lines(spark, folder))


def cleaned_relation(good: DataFrame, stopwords: list[str]) -> DataFrame:
    """``(file_name, line_no, id, time_stamp, tweet)`` from parsed good lines."""
    p = F.col("post")
    return good.select(
        "file_name",
        "line_no",
        p["id_str"].alias("id"),
        times.normalize_created_at(p["created_at"]).alias("time_stamp"),
        tx.clean_export_text(p["text"], stopwords).alias("tweet"),
    )


def clean_arff_lines(cleaned: DataFrame) -> DataFrame:
    """The cleaned relation as ARFF ``(line_no, line)``, data ordered by file and line."""
    line = F.concat_ws(",", arff.raw_value(F.col("id")), arff.raw_value(F.col("time_stamp")), arff.quote_string(F.col("tweet")))
    data = cleaned.select("file_name", "line_no", line.alias("line"))
    header = arff.header_lines("twitter", CLEAN_ATTRIBUTES, 2, 2, 1)
    return arff.arff_lines(data, [F.col("file_name").asc(), F.col("line_no").asc()], header)


def clean_archive(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean the archive: cleaned rows as ARFF, bad lines and per-file counts on the side.

    Lines are parsed once and checkpointed, so the three outputs share one
    parse and a lost executor does not send the job back to the raw files.
    Returns the cleaned rows.
    """
    stop = stopword_list(spark, folder)
    out = out_dir or new_work_dir(spark, "clean-archive")
    checkpoint_root(spark)
    parsed = archive.parse_lines(_lines(spark, folder)).checkpoint(eager=True)
    good = parsed.where(F.col("reason").isNull())
    bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    bad.write.mode("error").parquet(f"{out}/quarantine")
    archive.record_counts(parsed).write.mode("error").parquet(f"{out}/bad_counts")
    cleaned = cleaned_relation(good, stop)
    arff.write_arff(clean_arff_lines(cleaned), f"{out}/cleaned.arff")
    return cleaned


def export_clean_arff(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the cleaned archive as one ARFF file and return its lines."""
    stop = stopword_list(spark, folder)
    good, _ = archive.split_bad_records(_lines(spark, folder))
    lines = clean_arff_lines(cleaned_relation(good, stop))
    arff.write_arff(lines, path or f"{new_work_dir(spark, 'clean-arff')}/cleaned.arff")
    return lines


def arff_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cleaned archive as ARFF and read the file back as a table."""
    path = f"{new_work_dir(spark, 'arff-round-trip')}/cleaned.arff"
    export_clean_arff(spark, folder, path)
    return arff.read_arff(spark, path, [name for name, _ in CLEAN_ATTRIBUTES])


def load_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """Load a folder of collected text files into a post table partitioned by UTC day.

    Lines without a usable post are written beside it, unchanged.
    """
    use_utc(spark)
    out = new_work_dir(spark, "archive")
    posts, rest = archive.load_posts(archive.read_archive_files(spark, path))
    dated = posts.withColumn("day", F.to_date("post_time"))
    # A task reads files of many days, so without bringing a day's posts together it would write a small file for each.
    dated.hint("rebalance", "day").write.partitionBy("day").parquet(f"{out}/posts")
    rest.write.parquet(f"{out}/set-aside")
    return spark.read.schema(posts.schema).parquet(f"{out}/posts").select(posts.columns)


def merge_archive(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Merge the archive's files into the id-keyed post table and return it.

    The merge is run twice: the second run finds every file recorded and
    leaves the table unchanged, as a resumed or repeated run would.
    """
    root = store or new_work_dir(spark, "post-table")
    tweets = table(spark, folder, "tweets")
    merge.merge_batch(spark, tweets, root)
    merge.merge_batch(spark, tweets, root)
    return merge.post_table_view(merge.read_post_table(spark, root))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; the tests compare each job with its statement.

_CREATED_AT_UTC = r"""
timezone('UTC', try_strptime(substr(line->>'$.created_at', 5), '%b %d %H:%M:%S %z %Y'))
"""

_LINE_REASONS = r"""
parsed AS (
  SELECT file_name, line_no, line,
         CASE WHEN line IS NULL OR regexp_full_match(line, '\s*') THEN 'blank'
              WHEN NOT json_valid(line) THEN 'malformed'
              WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
              WHEN line->>'$.id_str' IS NULL THEN 'missing_id_str'
              WHEN line->>'$.created_at' IS NULL THEN 'missing_created_at'
              WHEN line->>'$.text' IS NULL THEN 'missing_text'
              WHEN NOT regexp_full_match(line->>'$.created_at',
                       '[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}')
                   OR """ + _CREATED_AT_UTC + r""" IS NULL THEN 'bad_created_at'
         END AS reason
  FROM raw_lines)
"""

_CLEANED = _LINE_REASONS + r""",
sw AS (SELECT list(lower(word)) AS words FROM stopwords),
kept AS (
  SELECT file_name, line_no, line->>'$.id_str' AS id,
         strftime(""" + _CREATED_AT_UTC + r""", '%d-%m-%Y-%H:%M') AS time_stamp,
         array_to_string(list_filter(regexp_extract_all(line->>'$.text', '\S+'),
             lambda w: NOT (starts_with(w, '@') OR contains(w, 'http') OR contains(w, 'www.'))), ' ') AS t
  FROM parsed WHERE reason IS NULL),
cleaned AS (
  SELECT file_name, line_no, id, time_stamp,
         array_to_string(list_filter(list_transform(list_filter(regexp_extract_all(t, '[A-Za-z0-9_]+'),
                                     lambda r: r <> 'RT' AND NOT regexp_matches(r, '[0-9_]')), lambda r: lower(r)),
                                     lambda r: NOT list_contains(sw.words, r)), ' ') AS tweet
  FROM kept, sw)
"""

LINE_REASONS_SQL = r"""
WITH """ + _LINE_REASONS + r"""
SELECT file_name, line_no, reason FROM parsed
"""

BAD_LINE_COUNTS_SQL = r"""
WITH """ + _LINE_REASONS + r"""
SELECT file_name, count(*) AS n_lines, count(reason) AS n_bad FROM parsed GROUP BY ROLLUP (file_name)
"""

PARSED_POSTS_SQL = r"""
SELECT file_name, line_no, TRY_CAST(line->>'$.id' AS BIGINT) AS id, line->>'$.id_str' AS id_str,
       line->>'$.created_at' AS created_at,
       CASE WHEN regexp_full_match(line->>'$.timestamp_ms', '[0-9]+')
            THEN make_timestamp(CAST(line->>'$.timestamp_ms' AS BIGINT) * 1000) END AS post_time,
       line->>'$.text' AS text, line->>'$.lang' AS lang, line->>'$.user.screen_name' AS screen_name,
       coalesce(json_type(line, '$.retweeted_status') <> 'NULL', false) AS is_retweet
FROM raw_lines
WHERE NOT regexp_full_match(line, '\s*') AND json_valid(line) AND json_type(line) = 'OBJECT'
"""

FIRST_LINES_SQL = r"""
WITH firsts AS (
  SELECT file_name, line_no, line FROM raw_lines WHERE length(line) > 3
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1),
typed AS (
  SELECT *, NOT regexp_full_match(line, '\s*') AND json_valid(line) AND json_type(line) = 'OBJECT' AS is_object
  FROM firsts)
SELECT file_name, line_no,
       CASE WHEN is_object THEN line->>'$.text' END AS text,
       CASE WHEN is_object THEN line->>'$.timestamp_ms' END AS time_stamp_ms
FROM typed
"""

CLEANED_RELATION_SQL = r"""
WITH """ + _CLEANED + r"""
SELECT file_name, line_no, id, time_stamp, tweet FROM cleaned
"""

CLEANED_ROWS_SQL = r"""
WITH """ + _CLEANED + r"""
SELECT id, time_stamp, tweet FROM cleaned
"""

CLEANED_ARFF_SQL = r"""
WITH """ + _CLEANED + r""",
header AS (
  SELECT * FROM (VALUES (1, '@RELATION twitter'), (2, ''), (3, ''), (4, '@ATTRIBUTE id string'),
                        (5, '@ATTRIBUTE time_stamp string'), (6, '@ATTRIBUTE tweet string'), (7, ''), (8, ''),
                        (9, '@DATA'), (10, '')) h(line_no, line))
SELECT CAST(line_no AS BIGINT) AS line_no, line FROM header
UNION ALL
SELECT CAST(10 + row_number() OVER (ORDER BY file_name, line_no) AS BIGINT) AS line_no,
       id || ',' || time_stamp || ',''' || replace(replace(tweet, '\', '\\'), '''', '\''') || '''' AS line
FROM cleaned
"""
