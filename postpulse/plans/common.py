"""Loading helpers shared by the jobs in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.session import use_utc
from postpulse.sources.tables import bounded_values, read_table

# Word lists are small, fixed tables; larger ones are rejected, not collected.
MAX_LIST_SIZE = 100_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with the session pinned to UTC."""
    use_utc(spark)
    return read_table(spark, folder, name)


def stopword_list(spark: SparkSession, folder: str) -> list[str]:
    """The stop words as a lower-case list."""
    words = bounded_values(table(spark, folder, "stopwords").select(F.lower("word").alias("word")), "word", MAX_LIST_SIZE)
    return list(words)


def keyword_list(spark: SparkSession, folder: str) -> list[str]:
    """The tracked keywords as written."""
    return list(bounded_values(table(spark, folder, "keywords"), "keyword", MAX_LIST_SIZE))


def replace_rule_list(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """``(find, replace_with)`` rules in rule order."""
    rules = table(spark, folder, "replace_rules").orderBy("rule_no").limit(MAX_LIST_SIZE + 1).collect()
    if len(rules) > MAX_LIST_SIZE:
        raise ValueError("replace_rules is larger than expected")
    return [(r.find, r.replace_with) for r in rules]


def labelled_rows(corpus: DataFrame, classes: tuple[int, ...] = (0, 4)) -> DataFrame:
    """Corpus rows of the given polarities with a double ``label`` (class index)."""
    pos = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("polarity"))
    return corpus.withColumn("label", (pos - 1).cast("double")).where(pos > 0)
