"""Reading the post archive: JSON lines with a declared schema.

Archive files hold one JSON object per line as delivered by the collector,
mixed with blank lines, truncated writes, bare arrays and stream notices. The
lines are parsed once with ``from_json`` against a fixed schema (no inference
pass over the data), and each line gets a ``reason`` that is null for a usable
post and names the first problem otherwise. Good and bad lines come from the
same parse, so splitting them costs one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions import times

_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


EXTENDED = _struct(("full_text", _S))
QUOTED = _struct(("id_str", _S), ("text", _S), ("extended_tweet", EXTENDED))
RETWEETED = _struct(("id_str", _S), ("text", _S), ("extended_tweet", EXTENDED), ("quoted_status", QUOTED))
USER = _struct(("id", T.LongType()), ("screen_name", _S))

# The fields of an archived post that any job reads. Other fields are skipped
# by the parser without being materialised.
POST_SCHEMA = _struct(
    ("id", T.LongType()),
    ("id_str", _S),
    ("created_at", _S),
    ("timestamp_ms", _S),
    ("text", _S),
    ("lang", _S),
    ("retweeted", T.BooleanType()),
    ("user", USER),
    ("extended_tweet", EXTENDED),
    ("quoted_status", QUOTED),
    ("retweeted_status", RETWEETED),
)

# Reasons a line is set aside, in the order they are tested.
BAD_REASONS = (
    "blank",
    "malformed",
    "not_object",
    "missing_id_str",
    "missing_created_at",
    "missing_text",
    "bad_created_at",
)


# Only standard JSON counts: no single quotes and no NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_json_value(line: Column) -> Column:
    """Whether ``line`` is exactly one JSON value, with nothing after it.

    The parser stops at the end of the first value, so the line is read inside
    an array, where text behind the value is an error or a second element. A
    line that closes the array itself fails inside an object, where the strict
    parser reads the line. Neither check keeps the value: the array is only
    counted, and the object is read for a field that it does not have.
    """
    elements = F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))
    field = F.from_json(F.concat(F.lit('{"value":'), line, F.lit("}")), "other string, bad string",
                        {"columnNameOfCorruptRecord": "bad"} | STRICT_JSON)
    return F.coalesce((elements == 1) & field["bad"].isNull(), F.lit(False))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``post`` (the parsed struct) and ``reason`` to a table of raw lines.

    ``reason`` is the first of :data:`BAD_REASONS` that applies, or null for a
    line whose ``id_str``, ``created_at`` and ``text`` are present and whose
    ``created_at`` parses. ``post`` is null for lines that are not objects.
    """
    line, post = F.col(line_col), F.col("post")
    valid_json = is_one_json_value(line)
    is_object = F.regexp_replace(line, "^\\s+", "").startswith("{")
    # Other lines are hidden from the parser, not taken out of its result: so every field of
    # ``post`` comes from one and the same expression, which a filter or a select evaluates once.
    out = lines.withColumn("post", F.from_json(F.when(is_object & valid_json, line), POST_SCHEMA, STRICT_JSON))
    reason = (
        F.when(line.isNull() | line.rlike("^\\s*$"), F.lit("blank"))
        .when(post.isNull(), F.when(valid_json, F.lit("not_object")).otherwise(F.lit("malformed")))
        .when(post["id_str"].isNull(), F.lit("missing_id_str"))
        .when(post["created_at"].isNull(), F.lit("missing_created_at"))
        .when(post["text"].isNull(), F.lit("missing_text"))
        .when(times.parse_created_at(post["created_at"]).isNull(), F.lit("bad_created_at"))
    )
    return out.withColumn("reason", reason)


def is_json_object(parsed: DataFrame) -> Column:
    """Predicate on :func:`parse_lines` output: the line is one JSON object."""
    return F.col("post").isNotNull()


def read_tweets(lines: DataFrame) -> DataFrame:
    """Posts extracted from archive lines, keeping file and line number.

    One row per line that is a JSON object; absent fields are null. ``post_time``
    is ``timestamp_ms`` as a timestamp; ``is_retweet`` marks lines carrying the
    retweeted post.
    """
    parsed = parse_lines(lines.select("file_name", "line_no", "line"))
    p = F.col("post")
    return parsed.where(is_json_object(parsed)).select(
        "file_name",
        "line_no",
        p["id"].alias("id"),
        p["id_str"].alias("id_str"),
        p["created_at"].alias("created_at"),
        times.post_time(p["timestamp_ms"]).alias("post_time"),
        p["text"].alias("text"),
        p["lang"].alias("lang"),
        p["user"]["screen_name"].alias("screen_name"),
        p["retweeted_status"].isNotNull().alias("is_retweet"),
    )


def split_bad_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)`` from one parse of archive lines; ``bad`` carries ``reason``."""
    parsed = parse_lines(lines)
    good = parsed.where(F.col("reason").isNull()).drop("reason")
    bad = parsed.where(F.col("reason").isNotNull()).drop("post")
    return good, bad


def record_counts(parsed: DataFrame) -> DataFrame:
    """Lines and bad lines per file, plus a total row with a null file name.

    ``rollup`` computes both levels in one aggregation with map-side partial
    sums, so a file with most of the lines is still pre-aggregated per task.
    """
    return (
        parsed.rollup("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("reason").isNotNull()).alias("n_bad"),
            F.grouping("file_name").alias("_total"),
        )
        .select("file_name", "n_lines", "n_bad")
    )


def first_line_per_file(lines: DataFrame, min_chars: int = 4) -> DataFrame:
    """The first line of each file with at least ``min_chars`` characters.

    A ``min`` over ``(line_no, line)`` per file is a plain hash aggregate with
    partial aggregation, so a file with very many lines costs no more than a
    scan of it.
    """
    picked = (
        lines.where(F.length("line") >= min_chars)
        .groupBy("file_name")
        .agg(F.min(F.struct("line_no", "line")).alias("first"))
    )
    parsed = parse_lines(picked.select("file_name", F.col("first.line_no").alias("line_no"), F.col("first.line").alias("line")))
    p = F.col("post")
    return parsed.select(
        "file_name",
        "line_no",
        p["text"].alias("text"),
        p["timestamp_ms"].alias("time_stamp_ms"),
    )


SEARCH_FIELDS = (
    "text",
    "extended_tweet.full_text",
    "quoted_status.text",
    "quoted_status.extended_tweet.full_text",
    "retweeted_status.text",
    "retweeted_status.extended_tweet.full_text",
)
# Keyword search over a post's own and quoted text only.
OWN_AND_QUOTED_FIELDS = SEARCH_FIELDS[:4]


def searchable_text(post: Column | None = None, fields: tuple[str, ...] = SEARCH_FIELDS) -> Column:
    """Lower-cased own, extended, quoted and retweeted texts in one string.

    Fields are separated by a NUL character so no match spans two fields.
    """
    def f(path: str) -> Column:
        if post is None:
            return F.col(path)
        node = post
        for part in path.split("."):
            node = node[part]
        return node

    return F.lower(F.concat_ws("\u0000", *[f(p) for p in fields]))


def full_text(post: Column | None = None) -> Column:
    """The untruncated text: ``extended_tweet.full_text`` when present, else ``text``."""
    if post is None:
        return F.coalesce(F.col("extended_tweet.full_text"), F.col("text"))
    return F.coalesce(post["extended_tweet"]["full_text"], post["text"])


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """``(file_name, line_no, line)`` of a folder of JSON-lines text files.

    Files lie in folders ``file_name=<name>``. The collector closes a file after
    ten minutes or 10,000 lines, so one fits into a row; reading it whole gives
    its lines their positions, however files are spread over tasks.
    """
    files = spark.read.schema("value string, file_name string").text(path, wholetext=True)
    text = F.regexp_replace("value", r"\n\z", "")
    lines = files.select("file_name", F.posexplode(F.split(text, "\n", -1)).alias("_at", "line"))
    return lines.select("file_name", (F.col("_at") + 1).cast("bigint").alias("line_no"), "line")


def load_posts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(posts, rest)``: typed posts of an archive, and the lines that hold none, unchanged.

    A post is one JSON object with an id, a text and a time of 1 to 13 digits.
    It keeps the columns of ``lines`` beside ``line``.
    """
    parsed = parse_lines(lines)
    p = F.col("post")
    usable = F.coalesce(
        p.isNotNull() & p["id_str"].isNotNull() & p["text"].isNotNull() & p["timestamp_ms"].rlike(r"^[0-9]{1,13}\z"),
        F.lit(False))
    posts = parsed.where(usable).select(
        *[c for c in lines.columns if c != "line"], p["id_str"].alias("id_str"), times.post_time(p["timestamp_ms"]).alias("post_time"),
        p["user"]["screen_name"].alias("screen_name"), p["text"].alias("text"))
    return posts, parsed.where(~usable).select(lines.columns)
