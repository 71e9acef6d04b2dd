"""The whole corpus pipeline on a small table, and its stages on columns with clashing names."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from table_checks import data_root


def test_pipeline_runs_and_stages_keep_columns(spark, tmp_path):
    folder = str(data_root() / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"label": F.lit(1), "_id": F.lit("x"), "_row": F.lit(2)})
    count = docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns, name
        found.write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        assert 0 < docs.count() and (name == "mixing" or docs.count() <= count)
        count = docs.count()
        if name in ("exact duplicates", "near duplicates"):
            texts = docs.select(F.lower("text"))
            assert texts.distinct().count() == count
    assert corpus_pipeline.run(spark, folder).count() > 0
