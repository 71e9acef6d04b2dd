"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.session import checkpoint_root

#: A word is a run of characters other than space and the ASCII controls from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later reads survive lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def whole_text(column: str) -> Column:
    """The text of a row; a missing text counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def content_key(id_column: str, text_column: str) -> Column:
    """A key made of a row's id and a hash of its text.

    Unlike a running number it is the same however the input is split, so it
    can match rows of two reads. Rows that repeat an id with its text share it.
    """
    return F.concat_ws(":", F.xxhash64(whole_text(text_column)).cast("string"), F.col(id_column).cast("string"))


def is_held_out(id_column: str, folds: int, held: int) -> Column:
    """Whether a row belongs to the held-out fold: CRC-32 of its id as text, modulo ``folds``.

    A row without an id is never held out.
    """
    fold = F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
    return F.coalesce(fold == held, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, train: Column, id_col: str, text_col: str, per_class: int
) -> DataFrame:
    """Rows (text, label) of at most ``per_class`` labelled documents of each class, 0 and 1.

    Only labels for which ``train`` holds are used. The choice goes by a hash of
    the id, so it is random but repeatable, and its bound lets it be broadcast:
    the documents' texts stay where they are read.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"), train.alias("_use"))
    known = known.where("_use AND _id IS NOT NULL").drop("_use").dropDuplicates(["_id"])
    zero, one = (known.where(F.col("label") == c).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for c in (0, 1))
    texts = docs.select(F.col(id_col).alias("_id"), whole_text(text_col).alias("text"))
    return texts.join(F.broadcast(zero.unionByName(one)), "_id").select("text", "label")
