"""Operators that find their rows again in a second read, on input whose rows move between reads."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postpulse.llm import exact_duplicates, mixing, private_data
from table_checks import data_root


@pytest.fixture(scope="module")
def shuffled(spark):
    """Documents after a shuffle, whose partitions Spark sizes anew for every set of columns; some columns have odd names."""
    docs = spark.read.parquet(str(data_root() / "sf0.1" / "documents.parquet"))
    return docs.withColumns({"label": F.lit(1), "_row": F.lit(2), "_key": F.lit(3)}).dropDuplicates(["doc_id"])


def test_no_text_is_lost(shuffled):
    texts = exact_duplicates.lower_ascii(F.coalesce("text", F.lit("")))
    kept = exact_duplicates.drop_duplicates(shuffled)
    assert kept.columns == shuffled.columns
    expected = {r[0] for r in shuffled.groupBy(texts.alias("t")).agg(F.max("doc_id").alias("id")).select("id").collect()}
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(expected)


def test_copies_are_those_planned_and_meet_targets(shuffled):
    plan = mixing.plan_copies(shuffled).join(shuffled.select("doc_id", "source"), "doc_id").collect()
    found = {r.doc_id: r["count"] for r in mixing.mix_sources(shuffled).groupBy("doc_id").count().collect()}
    assert found == {r.doc_id: r.copies for r in plan if r.copies}
    taken, targets = defaultdict(int), {}
    for r in plan:
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.02 * t + 50 for s, t in targets.items())


def test_a_small_source_passes_over_large_documents(spark):
    rows = [(i, "word " * n, "a") for i, n in enumerate((10, 20, 30, 4000, 900, 40))]
    plan = mixing.plan_copies(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=1.2).collect()
    assert abs(sum(r.size * r.copies for r in plan) - plan[0].target) <= 100


def test_private_data_is_masked_where_it_stands(shuffled):
    cleaned = private_data.sanitise(shuffled)
    assert cleaned.columns == shuffled.columns
    both = cleaned.select("doc_id", F.col("text").alias("clean")).join(shuffled.select("doc_id", "text"), "doc_id").collect()
    assert len(both) == shuffled.count()
    for r in both:
        end, expected = 0, Counter()
        for start, kind, stop in private_data.entity_spans(r.text or ""):
            if start >= end:
                expected[f"[{private_data.KINDS[kind]}]"] += 1
            end = max(end, stop)
        assert (r.clean is None) == (r.text is None)
        for name in ("[email]", "[ip]", "[card]", "[phone]"):
            assert (r.clean or "").count(name) - (r.text or "").count(name) == expected[name]
