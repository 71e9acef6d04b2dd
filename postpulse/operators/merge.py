"""An id-keyed post table kept up to date from archive file batches.

Files are merged oldest first, in groups. Each group is reduced to one row per
id, stored beside what the table holds, and committed on its own, so a run that
is stopped goes on after its last committed group.

Post ids grow with time, so the table is stored in slices of neighbouring ids.
A group adds a folder to the slices that its posts fall into: the latest ones,
and those of late posts. Readers merge the rows of an id; a slice of many
folders is written anew as one. A version is a list that names the stored folders of each slice,
and the names of the files merged so far. It is written last, and only a
whole list counts. Nothing is deleted, so readers of an earlier version are not disturbed.

Per id the table keeps the first and last file (by arrival number after the
last dot of the file name, then name), the first file's ``created_at``,
``text`` and author, and the number of deliveries. These merge by min, max
and sum, so the result does not depend on how files are grouped.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import times
from postpulse.operators.ranking import global_row_number
from postpulse.session import list_names, path_exists

TABLE_COLUMNS = ["id", "first_file", "last_file", "created_at", "text", "screen_name", "n_deliveries"]
# Ids that agree above these bits share a slice. Time-ordered ids with 22 bits below the
# millisecond fill one in about 19 hours; 64-bit ids of any kind give at most 65,536 slices.
SLICE_BITS = 48
# A slice stored in more folders than this is written anew as one.
MAX_FOLDERS = 16
_STATE = (
    "id BIGINT, first STRUCT<seq: DECIMAL(38,0), file_name: STRING, created_at: STRING, text: STRING, "
    "screen_name: STRING>, last STRUCT<seq: DECIMAL(38,0), file_name: STRING>, n_deliveries BIGINT"
)


def _current(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """(version number, folder) of the newest committed version; (0, None) when empty.

    A version folder is ``v<k>-<attempt>``; it counts once its list of slices
    is committed. Of two committed attempts of one version the first by name is used.
    """
    tried = [n for n in list_names(spark, f"{root}/versions") if n.startswith("v") and "-" in n]
    for name in sorted(tried, key=lambda n: (-int(n[1:].split("-", 1)[0]), n)):
        folder = f"{root}/versions/{name}"
        if path_exists(spark, f"{folder}/slices/_SUCCESS"):
            return int(name[1:].split("-", 1)[0]), folder
    return 0, None


def current_version(spark: SparkSession, root: str) -> int:
    """The newest committed version, 0 when the table is empty."""
    return _current(spark, root)[0]


def slice_folders(spark: SparkSession, root: str) -> dict[int, list[str]]:
    """The stored folders of each slice in the current version."""
    _, folder = _current(spark, root)
    found = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/slices").orderBy("slice", "folder").collect() if folder else []:
        found[r.slice].append(r.folder)
    return dict(found)


def _merged(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """One row per id of the stored ``folders``."""
    stored = spark.read.schema(_STATE).parquet(*folders) if folders else spark.createDataFrame([], _STATE)
    return stored.groupBy("id").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_deliveries").alias("n_deliveries"))


def read_post_table(spark: SparkSession, root: str) -> DataFrame:
    """The current post table (empty before the first merge)."""
    return _merged(spark, [f for folders in slice_folders(spark, root).values() for f in folders])


def merged_files(spark: SparkSession, root: str) -> DataFrame:
    """Names of the files merged so far."""
    _, folder = _current(spark, root)
    return spark.read.parquet(f"{folder}/files") if folder else spark.createDataFrame([], "file_name STRING")


def _slice(post_id: str) -> Column:
    return F.shiftright(F.col(post_id), SLICE_BITS)


def _reduce(rows: DataFrame) -> DataFrame:
    seq = times.file_sequence("file_name")
    return rows.groupBy("id").agg(
        F.min(F.struct(seq.alias("seq"), "file_name", "created_at", "text", F.col("user.screen_name").alias("screen_name"))).alias("first"),
        F.max(F.struct(seq.alias("seq"), "file_name")).alias("last"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )


def _write_slices(posts: DataFrame, target: str) -> dict[int, list[str]]:
    """Store ``posts`` by slice and return the new folder of each."""
    posts.withColumn("slice", _slice("id")).write.partitionBy("slice").parquet(target)
    names = [n for n in list_names(posts.sparkSession, target) if n.startswith("slice=")]
    return {int(n.split("=")[1]): [f"{target}/{n}"] for n in names if n[6:].lstrip("-").isdigit()}


def _merge_group(spark: SparkSession, rows: DataFrame, names: DataFrame, root: str) -> None:
    """Merge ``rows``, those of the files ``names``, and commit the next version."""
    target = f"{root}/versions/v{current_version(spark, root) + 1}-{uuid.uuid4().hex}"
    folders = slice_folders(spark, root)
    # Neighbouring ids share a task, so that a slice gets few files.
    for s, new in _write_slices(_reduce(rows.repartitionByRange("id")), f"{target}/table").items():
        folders[s] = folders.get(s, []) + new
    long = [s for s, stored in folders.items() if len(stored) > MAX_FOLDERS]
    if long:
        folders |= _write_slices(_merged(spark, [f for s in long for f in folders[s]]), f"{target}/joined")
    merged_files(spark, root).unionByName(names).write.parquet(f"{target}/files")
    stored = [(s, f) for s, of_slice in folders.items() for f in of_slice]
    spark.createDataFrame(stored, "slice BIGINT, folder STRING").coalesce(1).write.parquet(f"{target}/slices")


def merge_batch(spark: SparkSession, tweets: DataFrame, root: str, files_per_commit: int | None = None) -> int:
    """Upsert the rows of files not yet merged, oldest first; returns the version now current.

    Each ``files_per_commit`` files make one version; by default an eighth of
    the new files, and at least 1,000. A batch whose files are all recorded writes nothing.
    """
    place = F.struct(times.file_sequence("file_name").alias("seq"), "file_name")
    names = tweets.select("file_name").distinct()
    pending = global_row_number(names.join(merged_files(spark, root), "file_name", "left_anti"), [place.asc()], "at")
    n_files = pending.count()
    size = files_per_commit or max(1000, -(-n_files // 8))
    ends = pending.where((F.col("at") % size == 0) | (F.col("at") == n_files)).select("at", place.alias("last")).orderBy("at").collect()
    after = F.lit(True)
    for end in ends:
        last = F.struct(F.lit(end["last"]["seq"]).cast("decimal(38,0)").alias("seq"), F.lit(end["last"]["file_name"]).alias("file_name"))
        in_group = after & (place <= last)
        rows, earlier = tweets.where(in_group), merged_files(spark, root).where(in_group)
        if not earlier.isEmpty():
            rows = rows.join(earlier, "file_name", "left_anti")
        _merge_group(spark, rows, pending.where(in_group).select("file_name"), root)
        after = place > last
    return current_version(spark, root)


def post_table_view(state: DataFrame) -> DataFrame:
    """The post table in its published columns."""
    return state.select(
        "id",
        F.col("first.file_name").alias("first_file"),
        F.col("last.file_name").alias("last_file"),
        F.col("first.created_at").alias("created_at"),
        F.col("first.text").alias("text"),
        F.col("first.screen_name").alias("screen_name"),
        "n_deliveries",
    )
