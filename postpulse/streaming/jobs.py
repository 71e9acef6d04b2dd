"""Structured Streaming jobs over a landing folder of archive files.

Each job starts a query on :func:`postpulse.streaming.landing.read_landing`,
checkpoints it under ``checkpoint`` and runs until every file present has
been processed (``availableNow``), which is also how a stopped job resumes:
start it again with the same checkpoint. Results are read back from the
sinks by the ``read_*`` functions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.functions import times
from postpulse.models import logistic
from postpulse.models.pipelines import load_model
from postpulse.operators import labeling, ranking
from postpulse.operators.filters import matched_keywords
from postpulse.session import list_names
from postpulse.sources import archive
from postpulse.streaming.landing import (
    batch_writer,
    committed_attempt,
    first_arrivals,
    read_batches,
    read_landing,
    run_available,
)

# Python tasks do not import this package: the code of its UDFs travels
# with each task, so executors need no copy of the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Files read per micro-batch: bounds the batch size while keeping the
# per-batch overhead small.
FILES_PER_TRIGGER = 1000


def _posts(lines: DataFrame) -> DataFrame:
    """Parsed landing lines; ``post`` is null for lines that are not JSON objects."""
    return archive.parse_lines(lines)


def _p(field: str) -> Column:
    node = F.col("post")
    for part in field.split("."):
        node = node[part]
    return node


# --- keyword ingest -------------------------------------------------------


def ingest_keyword_posts(
    spark: SparkSession, landing: str, out: str, checkpoint: str, keywords: Sequence[str], files_per_trigger: int = FILES_PER_TRIGGER
) -> None:
    """Keep posts mentioning a keyword; set lines that are not posts aside.

    A line is ingested when it is a JSON object with ``id_str``, ``text`` and
    an all-digit ``timestamp_ms``; it is kept when a keyword occurs in any of
    its texts. Kept rows go to ``out/kept``, other lines to ``out/set_aside``.
    """
    parsed = _posts(read_landing(spark, landing, files_per_trigger))
    ms = times.epoch_ms(_p("timestamp_ms"))
    ingested = F.col("post").isNotNull() & _p("id_str").isNotNull() & _p("text").isNotNull() & ms.isNotNull()
    rows = parsed.select(
        "file_name",
        "line_no",
        "line",
        ingested.alias("_ok"),
        _p("id_str").try_cast("bigint").alias("id"),
        F.timestamp_millis(ms).alias("post_time"),
        _p("text").alias("text"),
        matched_keywords(keywords, post=F.col("post")).alias("matched"),
    )
    kept_writer = batch_writer(f"{out}/kept")
    aside_writer = batch_writer(f"{out}/set_aside")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        kept = batch.where(F.col("_ok") & (F.size("matched") > 0))
        kept_writer(kept.select("file_name", "line_no", "id", "post_time", "text", "matched"), batch_id)
        aside_writer(batch.where(~F.col("_ok")).select("file_name", "line_no", "line"), batch_id)
        batch.unpersist()

    query = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(query)


def read_keyword_posts(spark: SparkSession, out: str) -> DataFrame:
    """The kept posts of :func:`ingest_keyword_posts`."""
    schema = "file_name STRING, line_no BIGINT, id BIGINT, post_time TIMESTAMP, text STRING, matched ARRAY<STRING>"
    return read_batches(spark, f"{out}/kept", schema).select("file_name", "line_no", "id", "post_time", "text", "matched")


# --- raw archive ----------------------------------------------------------


def archive_lines(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    interval: str = "600 seconds",
    max_lines: int = 10_000,
    catch_up: bool = False,
) -> StreamingQuery | None:
    """Write every landing line, unchanged, to rolling text files of at most ``max_lines`` lines.

    Running, the query fires a trigger every ``interval`` of processing time
    and the started query is returned. With ``catch_up=True`` the same sink
    and checkpoint instead archive every file present and the call returns
    when done (how a stopped archiver is brought up to date). The file sink's
    log in the output folder makes each line appear exactly once, across
    restarts.
    """
    lines = read_landing(spark, landing, FILES_PER_TRIGGER).select(F.coalesce("line", F.lit("")).alias("value"))
    writer = (
        lines.writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", max_lines)
        .option("lineSep", "\n")
    )
    if not catch_up:
        return writer.trigger(processingTime=interval).start(out)
    run_available(writer.trigger(availableNow=True).start(out))
    return None


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """The archived lines with the archive file each is in."""
    df = spark.read.option("lineSep", "\n").text(out)
    return df.select(F.col("_metadata.file_name").alias("archive_file"), F.col("value").alias("line"))


def read_archive_rounds(spark: SparkSession, out: str, earlier: DataFrame) -> DataFrame:
    """The archived lines with their file's size, and whether the file is one of ``earlier`` (``round`` 1) or newer (2).

    ``earlier`` lists archive files (``archive_file``) as they stood when the archiver stopped.
    """
    known = earlier.select("archive_file").distinct().withColumn("_known", F.lit(True))
    lines = read_archive(spark, out).join(known, "archive_file", "left")
    size = F.count(F.lit(1)).over(Window.partitionBy("archive_file"))
    return lines.select(
        F.when(F.col("_known"), 1).otherwise(2).alias("round"), "archive_file", "line", size.alias("file_lines"))


def posts_from_archive(spark: SparkSession, archive_folder: str, out: str, checkpoint: str, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Turn the text files of :func:`archive_lines` into posts as they appear.

    Typed posts go to ``out/posts``, all other lines unchanged to
    ``out/quarantine``. The archive's own log tells which files are complete.
    """
    files = spark.readStream.option("lineSep", "\n").option("maxFilesPerTrigger", files_per_trigger).text(archive_folder)
    posts_writer, rest_writer = batch_writer(f"{out}/posts"), batch_writer(f"{out}/quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        posts, rest = archive.load_posts(batch)
        posts_writer(posts, batch_id)
        rest_writer(rest, batch_id)
        batch.unpersist()

    lines = files.select(F.col("value").alias("line"))
    query = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(query)


def read_archived_posts(spark: SparkSession, out: str) -> DataFrame:
    """The posts of :func:`posts_from_archive`."""
    schema = "id_str STRING, post_time TIMESTAMP, screen_name STRING, text STRING"
    return read_batches(spark, f"{out}/posts", schema).select("id_str", "post_time", "screen_name", "text")


# --- cleaning -------------------------------------------------------------


def clean_landing(spark: SparkSession, landing: str, out: str, checkpoint: str, stopwords: Sequence[str], files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Clean landing lines as they arrive: cleaned rows to ``out/cleaned``, bad lines with a reason to ``out/quarantine``."""
    parsed = _posts(read_landing(spark, landing, files_per_trigger))
    cleaned_writer = batch_writer(f"{out}/cleaned")
    bad_writer = batch_writer(f"{out}/quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = batch.where(F.col("reason").isNull()).select(
            "file_name",
            "line_no",
            _p("id_str").alias("id"),
            times.normalize_created_at(_p("created_at")).alias("time_stamp"),
            tx.clean_export_text(_p("text"), stopwords).alias("tweet"),
        )
        cleaned_writer(good, batch_id)
        bad_writer(batch.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line"), batch_id)
        batch.unpersist()

    query = parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_available(query)


def read_cleaned(spark: SparkSession, out: str) -> DataFrame:
    """The cleaned rows of :func:`clean_landing`."""
    schema = "file_name STRING, line_no BIGINT, id STRING, time_stamp STRING, tweet STRING"
    return read_batches(spark, f"{out}/cleaned", schema).select("file_name", "line_no", "id", "time_stamp", "tweet")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The bad lines of :func:`clean_landing` with their reasons."""
    schema = "file_name STRING, line_no BIGINT, reason STRING, line STRING"
    return read_batches(spark, f"{out}/quarantine", schema).select("file_name", "line_no", "reason", "line")


# --- first arrivals -------------------------------------------------------


def dedupe_landing(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Emit each post id once, at its first arrival; each micro-batch's ids are stored under its batch id."""
    parsed = _posts(read_landing(spark, landing, files_per_trigger))
    posts = parsed.where(F.col("post").isNotNull() & _p("id_str").isNotNull()).select(
        _p("id_str").alias("id_str"), "file_name", "line_no", "file_time"
    )
    firsts = first_arrivals(posts, "id_str").select("id_str", "file_name", "line_no")
    query = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(batch_writer(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def read_first_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """The first arrivals written by :func:`dedupe_landing`."""
    return read_batches(spark, out, "id_str STRING, file_name STRING, line_no BIGINT").drop("batch_id")


# --- daily word-list sentiment -------------------------------------------


def lexicon_daily_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, lexicon: DataFrame, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Per-day positive and negative post counts by the word lists, each id counted at its first arrival.

    Seen ids are streaming state; each micro-batch's new posts are labelled
    and counted per day, and the batch's partial counts are written under
    its batch id. Late posts add to their own day, with no cut-off.
    """
    parsed = _posts(read_landing(spark, landing, files_per_trigger))
    ms = times.epoch_ms(_p("timestamp_ms"))
    posts = parsed.where(
        F.col("post").isNotNull() & _p("id_str").isNotNull() & _p("text").isNotNull() & ms.isNotNull()
    ).select(
        _p("id_str").alias("id_str"),
        "file_name",
        "line_no",
        "file_time",
        times.utc_day(ms).alias("day"),
        archive.full_text(F.col("post")).alias("full_text"),
    )
    firsts = first_arrivals(posts, "id_str")
    partial_writer = batch_writer(f"{out}/partials")
    terms = labeling.lexicon_terms(lexicon).persist()

    def write(batch: DataFrame, batch_id: int) -> None:
        counted = labeling.lexicon_counts(batch, F.col("full_text"), lexicon, key="id_str", terms=terms)
        partial = counted.groupBy("day").agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count_if(F.col("n_pos") > F.col("n_neg")).alias("n_positive"),
            F.count_if(F.col("n_neg") > F.col("n_pos")).alias("n_negative"),
        )
        partial_writer(partial, batch_id)

    query = firsts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        run_available(query)
    finally:
        terms.unpersist()


def read_lexicon_daily(spark: SparkSession, out: str) -> DataFrame:
    """Running per-day totals of :func:`lexicon_daily_stream`."""
    schema = "day DATE, n_posts BIGINT, n_positive BIGINT, n_negative BIGINT"
    partials = read_batches(spark, f"{out}/partials", schema)
    return partials.groupBy("day").agg(
        F.sum("n_posts").cast("bigint").alias("n_posts"),
        F.sum("n_positive").cast("bigint").alias("n_positive"),
        F.sum("n_negative").cast("bigint").alias("n_negative"),
    )


# --- model scoring --------------------------------------------------------


def score_landing(spark: SparkSession, landing: str, out: str, checkpoint: str, model_path: str, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Score posts as they land with a saved model and keep per-day post and positive counts.

    The model is loaded once when the query starts. The per-day counts are
    streaming aggregation state in the checkpoint; after each micro-batch the
    whole (one row per day) table is written under the batch id.
    """
    model = load_model(model_path)
    parsed = _posts(read_landing(spark, landing, files_per_trigger))
    ms = times.epoch_ms(_p("timestamp_ms"))
    posts = parsed.where(F.col("post").isNotNull() & _p("text").isNotNull() & ms.isNotNull()).select(
        "file_name", "line_no", _p("text").alias("text"), times.utc_day(ms).alias("day")
    )
    daily = (
        model.transform(posts)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("prediction") == 1.0).alias("n_positive"))
    )
    query = (
        daily.writeStream.outputMode("complete")
        .foreachBatch(batch_writer(f"{out}/snapshots"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def read_scored_daily(spark: SparkSession, out: str) -> DataFrame:
    """The latest per-day counts of :func:`score_landing`."""
    schema = "day DATE, n_posts BIGINT, n_positive BIGINT"
    batches = sorted(
        (int(n.split("=", 1)[1]) for n in list_names(spark, f"{out}/snapshots") if n.startswith("batch_id=")), reverse=True
    )
    for b in batches:
        attempt = committed_attempt(spark, f"{out}/snapshots/batch_id={b}")
        if attempt is not None:
            return spark.read.schema(schema).parquet(attempt).select("day", "n_posts", "n_positive")
    return spark.createDataFrame([], schema)


# --- incremental logistic regression -------------------------------------

# Step size and L2 strength of the per-file gradient step.
LEARNING_RATE = 0.5
L2_PENALTY = 0.01
# Consecutive files with fewer labelled posts than this together take their steps in one task.
SHORT_STEPS = 50_000
_SUMMARY_SCHEMA = "batch_no BIGINT, file_name STRING, n_posts BIGINT, n_labelled BIGINT, n_correct BIGINT"
_WEIGHTS_SCHEMA = "term STRING, weight DOUBLE, step BIGINT"


def _weights_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """(term, weight, step) as of the latest micro-batch before ``batch_id``."""
    ids = sorted((int(n.split("=", 1)[1]) for n in list_names(spark, root) if n.startswith("batch_id=")), reverse=True)
    for earlier in ids:
        attempt = committed_attempt(spark, f"{root}/batch_id={earlier}") if earlier < batch_id else None
        if attempt is not None:
            return spark.read.schema(_WEIGHTS_SCHEMA).parquet(attempt)
    return spark.createDataFrame([(logistic.INTERCEPT, 0.0, 0)], _WEIGHTS_SCHEMA)


def _latest(weights: DataFrame) -> DataFrame:
    return weights.groupBy("term").agg(F.max_by("weight", "step").alias("weight"), F.max("step").alias("step"))


def _runs(lengths: Iterable[tuple[int, int]], short: int) -> Iterator[tuple[int, int, int]]:
    """(first step, last step, labelled posts) of steps taken together: long ones alone, short ones in a row.

    ``lengths`` has the number and the labelled posts of every step that has any.
    """
    first, last, size = None, None, 0
    for step, n_labelled in lengths:
        if first is not None and size + n_labelled > short:
            yield first, last, size
            first, size = None, 0
        first, last, size = step if first is None else first, step, size + n_labelled
    if first is not None:
        yield first, last, size


def train_logistic_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    emoticons: DataFrame,
    lexicon: DataFrame,
    stopwords: Sequence[str],
    learning_rate: float = LEARNING_RATE,
    l2: float = L2_PENALTY,
    files_per_trigger: int = 100,
    short_steps: int = SHORT_STEPS,
) -> None:
    """Online logistic regression over weakly labelled posts, one gradient step per archive file.

    Files are taken in landing order. For each file, its labelled posts are
    scored with the current weights (counting correct predictions), then the
    weights take one L2-regularised gradient step on the mean log-loss of
    those posts. Labels come from emoticons, then word lists; features are
    counts of the tokens that are no stop words.

    Weights are a table keyed by term, of which a micro-batch reads the terms of
    its own posts. A step needs the weights of the one before, so only the order
    of the files is sequential: a file's posts are scored and their slopes summed
    by joins and aggregates. Neighbouring files with at most ``short_steps``
    labelled posts together would leave the cluster idle between steps; they take
    theirs in one task. Each step's changed weights are stored as a version of
    their own; a replayed micro-batch starts from the same weights and yields the
    same again.
    """
    positive, negative = labeling.emoticon_lists(emoticons)
    terms_table = labeling.lexicon_terms(lexicon).persist()
    parsed = _posts(read_landing(spark, landing, files_per_trigger))
    lines = parsed.select(
        "file_name",
        "file_time",
        "line_no",
        (F.col("post").isNotNull() & _p("text").isNotNull()).alias("is_post"),
        _p("text").alias("text"),
        archive.full_text(F.col("post")).alias("full_text"),
    )
    write_summary, write_versions, write_weights = (batch_writer(f"{out}/{name}") for name in ("steps", "versions", "weights"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        e_pos, e_neg = labeling.emoticon_counts(F.col("text"), positive, negative)
        keyed = batch.where("is_post").select(
            "file_name", "line_no", "full_text", e_pos.alias("e_pos"), e_neg.alias("e_neg"),
            tx.drop_words(tx.ascii_tokens("text"), stopwords).alias("tokens"),
        ).withColumn("key", F.struct("file_name", "line_no"))
        counted = labeling.lexicon_counts(
            keyed, F.col("full_text"), lexicon, key="key", terms=terms_table, keep=["e_pos", "e_neg", "tokens"])
        label = F.coalesce(
            labeling.majority_label(F.col("e_pos"), F.col("e_neg")), labeling.majority_label(F.col("n_pos"), F.col("n_neg")))
        posts = counted.select(
            "key.file_name", F.col("key").alias("post"), F.when(label == "pos", 1.0).when(label == "neg", 0.0).alias("y"),
            F.col("tokens").alias("terms"),
        ).persist()

        before = _weights_before(spark, f"{out}/weights", batch_id)
        done = before.where(F.col("term") == logistic.INTERCEPT).first()["step"]
        sizes = posts.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_posts"), F.count("y").alias("n_labelled"))
        files = batch.groupBy("file_name").agg(F.min("file_time").alias("file_time")).join(sizes, "file_name", "left")
        steps = ranking.global_row_number(files, [F.col("file_time").asc(), F.col("file_name").asc()], "step").select(
            (F.col("step") + done).cast("bigint").alias("step"), "file_name",
            *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_posts", "n_labelled")]).checkpoint()
        n_files = steps.count()
        lengths = steps.where("n_labelled > 0").select("step", "n_labelled").orderBy("step").toPandas()
        labelled = posts.where("y IS NOT NULL").join(steps.select("step", "file_name"), "file_name")
        labelled = labelled.sortWithinPartitions("step").persist()

        used = labelled.select(F.explode("terms").alias("term")).distinct()
        start = F.lit(0.0).alias("weight"), F.lit(done).cast("bigint").alias("step")
        weights = before.join(used, "term", "left_semi").unionByName(before.where(F.col("term") == logistic.INTERCEPT))
        weights = weights.unionByName(used.join(before, "term", "left_anti").select("term", *start)).checkpoint()
        changes = []
        for first, last, size in _runs(zip(lengths["step"].tolist(), lengths["n_labelled"].tolist(), strict=True), short_steps):
            of_run = labelled.where(F.col("step").between(first, last))
            if size > short_steps:
                changed = logistic.gradient_step(of_run, weights, first, size, learning_rate, l2)
            else:
                changed = logistic.short_gradient_steps(of_run, weights, learning_rate, l2)
            changes.append(changed.checkpoint())
            weights = _latest(weights.unionByName(changes[-1].drop("n_correct"))).checkpoint()

        versions = reduce(DataFrame.unionByName, changes, weights.limit(0).withColumn("n_correct", F.lit(0).cast("bigint")))
        write_versions(versions, batch_id)
        right = versions.where(F.col("term") == logistic.INTERCEPT).select("step", "n_correct")
        write_summary(steps.join(right, "step", "left").select(
            F.col("step").alias("batch_no"), "file_name", "n_posts", "n_labelled",
            F.coalesce("n_correct", F.lit(0)).alias("n_correct")), batch_id)
        # The intercept, which never shrinks, also tells how many steps were taken.
        counted_on = F.when(F.col("term") == logistic.INTERCEPT, F.lit(done + n_files)).otherwise(F.col("step"))
        write_weights(before.join(weights, "term", "left_anti").unionByName(weights).withColumn("step", counted_on), batch_id)
        for cached in (labelled, posts, batch):
            cached.unpersist()

    query = lines.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        run_available(query)
    finally:
        terms_table.unpersist()


def read_training_summary(spark: SparkSession, out: str) -> DataFrame:
    """One row per archive file (one gradient step) of :func:`train_logistic_stream`."""
    return read_batches(spark, f"{out}/steps", _SUMMARY_SCHEMA).drop("batch_id")


def read_weight_versions(spark: SparkSession, out: str) -> DataFrame:
    """``(term, weight, step)``: the weights that each step of :func:`train_logistic_stream` changed."""
    return read_batches(spark, f"{out}/versions", _WEIGHTS_SCHEMA).drop("batch_id")
