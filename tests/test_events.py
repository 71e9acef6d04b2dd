"""Events, passed-on posts, influence, learned word lists, deleted posts and the merged post table on small made-up rows."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.operators import bursts, merge, ranking, series, spread, word_lists
from postpulse.plans import event_jobs as ej
from postpulse.plans.common import table
from postpulse.sources import deletions
from table_checks import assert_same_rows


def _influence_by_matrix(links: list[tuple[str, str, int]]) -> dict[str, float]:
    """The scores as the solution of their linear equations."""
    names = sorted({name for source, target, _ in links for name in (source, target)})
    at = {name: i for i, name in enumerate(names)}
    passed = np.zeros((len(names), len(names)))
    for source, target, n in links:
        passed[at[target], at[source]] += n
    out = passed.sum(axis=0)
    passed = np.where(out > 0, passed / np.where(out > 0, out, 1), 1 / len(names))  # without links: to everyone
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * passed, np.full(len(names), 0.15 / len(names)))
    return dict(zip(names, scores, strict=True))


@pytest.mark.parametrize("links", [
    [("a", "b", 1)],
    [("a", "b", 2), ("b", "a", 1)],  # a closed circle fades slowest
    [("a", "b", 3), ("a", "c", 1), ("b", "c", 1), ("c", "a", 2), ("d", "a", 1), ("e", "f", 5)],
])
def test_influence_solves_its_equations(spark, links):
    got = spread.influence(spark.createDataFrame(links, "source string, target string, n long")).collect()
    expected = _influence_by_matrix(links)
    assert {r.account for r in got} == set(expected)
    assert all(r.score == pytest.approx(expected[r.account], rel=1e-7) for r in got)
    assert sum(r.n_retweeted for r in got) == sum(r.n_retweets for r in got) == sum(n for *_, n in links)


def test_influence_over_the_archive(spark, sf001):
    links = spread.retweet_links(table(spark, sf001, "tweets"))
    expected = _influence_by_matrix([tuple(r) for r in links.collect()])
    got = {r.account: r.score for r in ej.score_accounts(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert all(score == pytest.approx(expected[name], rel=1e-7) for name, score in got.items())


def test_jobs_accept_archives_without_retweets_or_posts(spark, sf001):
    tweets = table(spark, sf001, "tweets")
    for rows in (tweets.where(F.col("retweeted_status").isNull()), tweets.limit(0)):
        assert spread.retweet_spread(rows).collect() == []
        assert spread.influence(spread.retweet_links(rows)).collect() == []
    scores = table(spark, sf001, "scores").limit(0)
    assert bursts.event_bursts(scores, ["the"]).collect() == []
    assert series.negativity_cutoffs(scores).collect() == []
    assert word_lists.learn_word_lists(table(spark, sf001, "corpus").limit(0)).collect() == []


def test_running_totals_span_partitions(spark):
    rows = spark.range(1000).repartition(7).select(F.col("id").alias("at"), (F.col("id") % 5).alias("n"))
    got = {r["at"]: r.n for r in ranking.running_totals(rows, [F.col("at").desc()], ["n"]).collect()}
    values = np.arange(1000) % 5
    assert got == {i: int(values[i:].sum()) for i in range(1000)}


def test_deleted_posts_and_their_retweets_go(spark):
    # Archive lines made up for this test.
    lines = [
        {"id_str": "1", "text": "stays"},
        {"id_str": "2", "text": "deleted by a later line"},
        {"id_str": "3", "text": "RT @a: deleted", "retweeted_status": {"id_str": "2"}},
        {"id_str": "4", "text": "RT @a: stays", "retweeted_status": {"id_str": "1"}},
        {"delete": {"status": {"id_str": "2"}}},
        {"delete": {"status": {"id_str": "99"}}},
        {"id_str": "5"},
    ]
    texts = [json.dumps(v) for v in lines] + ['{"\\u0064elete": {"status": {"id_str": "6"}}}', '{"id_str": "6", "text": "x"}', "", "[1]", '{"id_str']
    archive = spark.createDataFrame([("f.1", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    deleted = deletions.deleted_ids(archive)
    kept = deletions.drop_deleted_posts(archive, deleted)
    assert sorted(r.id_str for r in kept.collect()) == ["1", "4"]
    again = deletions.drop_deleted_posts(kept.select(archive.columns), deleted)
    assert_same_rows(again.collect(), kept.collect())


def test_merge_commits_groups_and_rewrites_only_their_slices(spark, tmp_path):
    def rows(*posts):
        values = [(i << merge.SLICE_BITS, name, "now", text, ("someone",)) for i, name, text in posts]
        return spark.createDataFrame(values, "id long, file_name string, created_at string, text string, user struct<screen_name: string>")

    root = str(tmp_path / "posts")
    first = rows((1, "f.1", "a"), (1, "f.1", "a"), (2, "f.2", "b"), (3, "f.10", "c"))
    assert merge.merge_batch(spark, first, root, files_per_commit=1) == 3
    before = merge.slice_folders(spark, root)
    assert merge.merge_batch(spark, first.unionByName(rows((3, "f.11", "c again"))), root, files_per_commit=1) == 4
    after = merge.slice_folders(spark, root)
    assert {s for s in after if after[s] != before.get(s)} == {3}
    table_rows = merge.post_table_view(merge.read_post_table(spark, root)).collect()
    assert sorted((r.id >> merge.SLICE_BITS, r.first_file, r.last_file, r.text, r.n_deliveries) for r in table_rows) == [
        (1, "f.1", "f.1", "a", 2), (2, "f.2", "f.2", "b", 1), (3, "f.10", "f.11", "c", 2)]


def test_merge_stores_each_delivery_once_and_joins_slices_of_many_folders(spark, tmp_path, monkeypatch):
    def rows(numbers):
        values = [(n % 2, f"f.{n}", "now", f"text {n}", ("someone",)) for n in numbers]
        return spark.createDataFrame(values, "id long, file_name string, created_at string, text string, user struct<screen_name: string>")

    monkeypatch.setattr(merge, "MAX_FOLDERS", 2)
    root = str(tmp_path / "posts")
    merge.merge_batch(spark, rows([1, 2]), root, files_per_commit=1)
    folders = merge.slice_folders(spark, root)[0]
    assert len(folders) == 2 and spark.read.parquet(*folders).count() == 2
    merge.merge_batch(spark, rows(range(4)), root)  # an older and a newer file
    assert len(merge.slice_folders(spark, root)[0]) == 1
    found = {r.id: (r.first_file, r.last_file, r.text, r.n_deliveries) for r in merge.post_table_view(merge.read_post_table(spark, root)).collect()}
    assert found == {0: ("f.0", "f.2", "text 0", 2), 1: ("f.1", "f.3", "text 1", 2)}
