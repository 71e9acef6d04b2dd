"""Landing folders, per-batch sinks and keyed first-arrival state for streams.

Archive files land in a folder as they are closed, one file per archive file,
with the columns of the raw-lines table: ``file_name``, ``line_no``, ``line``
and ``file_time``. Spark's file source picks new files up in modification
time order and records in its checkpoint which files each micro-batch read,
so a restarted query replays an unfinished batch with the same files.

Outputs written from ``foreachBatch`` go to a new attempt folder under
their batch id and count only once committed; readers take one committed
attempt per batch id, so a replayed batch never adds its rows twice and
nothing written earlier has to be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postpulse.session import list_names, path_exists

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("file_time", T.TimestampType(), True),
        T.StructField("file_name", T.StringType(), True),
    ]
)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Order in which lines arrive: file close time, file name, line number.
ARRIVAL_ORDER = ("file_time", "file_name", "line_no")


def read_landing(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of archive lines landing under ``path``.

    The schema is declared; files are taken oldest first, at most
    ``files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def write_attempt(df: DataFrame, folder: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a new attempt folder under ``folder``; Spark marks it committed when done."""
    target = f"{folder}/attempt={uuid.uuid4().hex}"
    df.write.mode("error").format(fmt).save(target)
    return target


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """One committed attempt under ``folder`` (the first by name), or None."""
    for name in list_names(spark, folder):
        if name.startswith("attempt=") and path_exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


def batch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer: batch ``n`` goes to a new attempt under ``path/batch_id=n``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_attempt(df, f"{path}/batch_id={batch_id}", fmt)

    return write


def read_batches(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Everything written by :func:`batch_writer`, one committed attempt per batch, with ``batch_id``."""
    chosen = []
    for name in list_names(spark, path):
        if name.startswith("batch_id="):
            attempt = committed_attempt(spark, f"{path}/{name}")
            if attempt is not None:
                chosen.append(attempt)
    if not chosen:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("int"))
    return spark.read.schema(schema).option("basePath", path).parquet(*chosen).drop("attempt")


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish and surface its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream failed: {err}")


def first_arrivals(stream: DataFrame, key: str, order: tuple[str, ...] = ARRIVAL_ORDER) -> DataFrame:
    """Rows of ``stream`` for keys never seen before, one per key, the earliest in ``order``.

    The first row of every key is streaming aggregation state kept in the
    checkpoint, with the time of the micro-batch that brought it. A micro-batch
    emits the rows that carry its own time, so a key is emitted once across
    micro-batches and restarts; a replayed micro-batch has the same time again.
    Start the query in ``update`` mode. Seen keys only grow, so the state is
    kept in RocksDB, on disk rather than in memory.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    others = [c for c in stream.columns if c != key and c not in order]
    first = F.min(F.struct("_seen", *order, *others)).alias("_first")
    kept = stream.withColumn("_seen", F.current_timestamp()).groupBy(key).agg(first)
    new = kept.where(F.col("_first._seen") == F.current_timestamp())
    return new.select(*[key if c == key else F.col("_first")[c].alias(c) for c in stream.columns])
