"""Hashed term counts as rows: what MLlib's ``HashingTF`` puts into a vector, per bucket."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sparse vector as text: size, indices, values.
_SPARSE = r"\(\d+,(\[.*\]),(\[.*\])\)"


def with_bucket_counts(rows: DataFrame, terms: Column, num_features: int = 3000, output: str = "buckets") -> DataFrame:
    """Add ``output``: per row, ``(bucket, count)`` for each bucket that its terms fall into.

    SQL cannot reach into a vector but can print it, so the vector's text is
    read back as arrays, without leaving the JVM.
    """
    named = rows.withColumn("_terms", F.coalesce(terms, F.array().cast("array<string>")))
    counted = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features).transform(named)
    text = F.col("_tf").cast("string")
    buckets = F.from_json(F.regexp_extract(text, _SPARSE, 1), "array<int>").alias("bucket")
    counts = F.from_json(F.regexp_extract(text, _SPARSE, 2), "array<double>").alias("count")
    return counted.withColumn(output, F.arrays_zip(buckets, counts)).drop("_terms", "_tf")
