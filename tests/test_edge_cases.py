"""Hand-written cases for each cleaning, parsing and labelling rule.

All texts, ids and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.functions import times
from postpulse.models.pipelines import stemmed_logistic
from postpulse.operators import series
from postpulse.plans import archive_jobs, line_jobs
from postpulse.sources import archive

STOP = ["a", "i", "the", "not", "is"]


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("out")).first().out


def test_training_cleaner_cases(spark):
    assert _one(spark, "@amy I can't go. #sad", tx.clean_training_text) == "I can not go"
    assert _one(spark, "see http://a.co/x", tx.clean_training_text) == "see URL"
    assert _one(spark, "#www.a.org ok", tx.clean_training_text) == "URL ok"
    assert _one(spark, "won't stop;now", tx.clean_training_text) == "won not stopnow"
    def literal(c):
        return tx.clean_training_text(c, literal=True)

    assert _one(spark, "see http://a.co/x", literal) == "see http://aco/x"
    assert _one(spark, "#www.a.org ok", literal) == "URL ok"
    assert _one(spark, "@amy I can't go. #sad", literal) == "I can not go"


def test_single_steps(spark):
    assert _one(spark, "@amy I can't go. #sad", tx.strip_mentions_hashtags) == "I can't go."
    assert _one(spark, "x  #Golf @a", lambda c: tx.strip_mentions_hashtags(c, "unwrap")) == "x  Golf"
    assert _one(spark, "see http://a.co/x now", lambda c: tx.mask_urls(c, "")) == "see now"
    assert _one(spark, "stop;now, ok.", tx.strip_punctuation) == "stopnow ok"
    assert _one(spark, "'them can't don't won't 'T", tx.expand_negation) == " nothem can not don not won not 'T"


def test_tokens(spark):
    assert _one(spark, "Café a_b 42", tx.ascii_tokens) == ["caf", "a_b", "42"]
    assert _one(spark, "   ", tx.ascii_tokens) == []
    assert _one(spark, None, tx.ascii_tokens) == []
    assert _one(spark, "RT rt 18 x2 Golf", tx.alpha_tokens) == ["rt", "golf"]
    assert _one(spark, "not the Not game", lambda c: tx.drop_words(tx.ascii_tokens(c), STOP, keep=("not",))) == ["not", "not", "game"]
    assert _one(spark, "the game the end", lambda c: tx.drop_words(tx.ascii_tokens(c), STOP)) == ["game", "end"]


def test_archive_cleaner_cases(spark):
    assert _one(spark, "RT @amy: Birdie #Golf 18", lambda c: tx.clean_export_text(c, STOP)) == "birdie golf"
    assert _one(spark, "RT @amy: Birdie #Golf 18", lambda c: tx.clean_export_text(c, STOP, literal=True)) == "amy birdie golf "
    assert _one(spark, "@a https://x.io/p", lambda c: tx.clean_export_text(c, STOP)) == ""


def test_word_runs(spark):
    df = spark.createDataFrame([(["one"],), (["one", "two", "three"],)], "t array<string>")
    out = [r.g for r in df.select(tx.ngrams(F.col("t"), 2).alias("g")).collect()]
    assert out == [[], ["one two", "two three"]]
    assert _one(spark, "gr8 &amp;amp; b4", lambda c: tx.replace_substrings(c, [("&amp;", "&"), ("gr8", "great")])) == "great &amp; b4"


def test_times(spark):
    assert _one(spark, "Mon Jan 01 23:30:59 -0200 2024", times.normalize_created_at) == "02-01-2024-01:30"
    assert _one(spark, "Thu Apr 02 99:99:99 +0000 2026", times.normalize_created_at) is None
    assert _one(spark, "2026-May 01", times.normalize_created_at) is None
    assert _one(spark, "Sun Apr 26 16:05:32 +0000", times.normalize_created_at) is None
    assert _one(spark, "1775127229617", times.event_time) == dt.datetime(2026, 4, 2, 10, 53, 49)
    assert _one(spark, "NaN", times.event_time) is None


def test_bad_line_reasons(spark):
    # made-up archive lines, some deliberately broken
    lines = [
        ("f.1", 1, '{"id_str":"7","created_at":"Mon Jan 01 10:00:00 +0000 2024","text":"hi"}'),
        ("f.1", 2, "{bad"),
        ("f.1", 3, "   "),
        ("f.1", 4, "[1]"),
        ("f.1", 5, '{"limit":{"track":3}}'),
        ("f.1", 6, '{"id_str":"8","text":"x"}'),
        ("f.1", 7, '{"id_str":"9","created_at":"Mon Jan 01 10:00:00 +0000 2024"}'),
        ("f.1", 8, '{"id_str":"9","created_at":"Mon Jan 01 99:00:00 +0000 2024","text":"x"}'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r.line_no: r.reason for r in archive.parse_lines(df).collect()}
    assert got == {
        1: None, 2: "malformed", 3: "blank", 4: "not_object", 5: "missing_id_str",
        6: "missing_created_at", 7: "missing_text", 8: "bad_created_at",
    }
    good, bad = archive.split_bad_records(df)
    assert good.count() + bad.count() == len(lines)


def test_daily_series_fills_gaps(spark):
    # made-up scores: positives on 1 and 3 January only, one post scored twice
    day = 86_400_000
    base = 1_704_067_200_000
    scores = spark.createDataFrame(
        [(1, str(base + 5), 1.0), (1, str(base + 5), 1.0), (2, str(base + 2 * day), 1.0), (3, "NaN", 1.0), (4, None, 0.0)],
        "tweet_id bigint, time_stamp_ms string, prediction double",
    )
    got = [(r.day, r.n_posts, r.n_positive) for r in series.daily_sentiment(scores).orderBy("day").collect()]
    assert got == [(dt.date(2024, 1, 1), 1, 1), (dt.date(2024, 1, 2), 0, 0), (dt.date(2024, 1, 3), 1, 1)]


def test_only_standard_json_lines_are_posts(spark):
    post = '{"id_str":"1","created_at":"Thu Apr 02 07:01:12 +0000 2026","text":"x"}'
    lines = {
        post: None, post + " junk": "malformed", post + post: "malformed", post.replace('"', "'"): "malformed",
        '{"id":NaN}': "malformed", "[1] x": "malformed", "[1]": "not_object", "[1],[2": "malformed",
        post + "],[2": "malformed", "   ": "blank",
    }
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.line: r.reason for r in archive.parse_lines(rows).collect()} == lines


def test_fields_of_another_type_leave_the_rest_of_a_post(spark):
    # made-up archive lines
    lines = ['{"id":"x","id_str":7,"text":{"a":[1]},"user":{"id":"y","screen_name":"amy"},"quoted_status":5}', '{"id_str":null}', " {} ", None]
    rows = archive.parse_lines(spark.createDataFrame([(line,) for line in lines], "line string"))
    got = [(r.post and (r.post.id, r.post.id_str, r.post.text, r.post.user and r.post.user.screen_name, r.post.quoted_status), r.reason)
           for r in rows.collect()]
    assert got == [((None, "7", '{"a":[1]}', "amy", None), "missing_created_at"), ((None,) * 5, "missing_id_str"),
                   ((None,) * 5, "missing_id_str"), (None, "blank")]


def test_filters_on_posts_repeat_no_parse_for_each_field(spark):
    parsed = archive.parse_lines(spark.createDataFrame([("{}",)], "line string"))
    post = F.col("post")
    plan = parsed.where(post.isNotNull() & post["id_str"].isNotNull()).select(post["id_str"])._jdf.queryExecution().optimizedPlan().toString()
    # The filter reads the post twice and the select once, each time with its check for a whole object.
    assert 0 < plan.count("from_json") <= 6


def test_times_outside_the_calendar_are_null(spark):
    assert _one(spark, "1775113272000000000", times.event_time) is None
    assert _one(spark, "1775113272000\n", times.event_time) is None
    assert _one(spark, "1775113272000", times.event_time) is not None


def test_every_stem_stays_in_the_vocabulary(spark):
    words = [f"w{i}x" for i in range(300_000)]  # more terms than the default vocabulary holds
    rows = spark.createDataFrame([(words[i::100],) for i in range(100)], "terms array<string>")
    vocabulary = stemmed_logistic([]).getStages()[-2].setInputCol("terms").fit(rows).vocabulary
    assert len(vocabulary) == len(words)


def test_good_and_bad_lines_are_stored_apart(spark, tmp_path):
    # made-up archive lines, one deliberately broken
    good = '{"id_str":"7","created_at":"Mon Jan 01 10:00:00 +0000 2024","text":"hi"}'
    rows = spark.createDataFrame([("f.1", 1, good), ("f.1", 2, "{bad")], "file_name string, line_no bigint, line string")
    rows.write.parquet(str(tmp_path / "raw_lines.parquet"))
    got = line_jobs.bad_line_reasons(spark, str(tmp_path), str(tmp_path / "out"))
    assert {tuple(r) for r in got.collect()} == {("f.1", 1, None), ("f.1", 2, "malformed")}
    stored = {kind: spark.read.parquet(str(tmp_path / f"out/lines/kind={kind}")).collect() for kind in ("good", "bad")}
    assert [(r.line, r.reason) for r in stored["good"]] == [(good, None)]
    assert [(r.line, r.reason) for r in stored["bad"]] == [("{bad", "malformed")]


def test_a_day_of_many_small_files_is_stored_in_one(spark, tmp_path):
    # made-up archive files, each with a post of either day and a line without one
    for i in range(40):
        (tmp_path / f"file_name=f.{i}").mkdir()
        posts = [f'{{"id_str":"{i}","timestamp_ms":"{ms}","text":"x"}}' for ms in (1704103200000, 1704189600000)]
        (tmp_path / f"file_name=f.{i}" / "part.txt").write_text("\n".join([*posts, "{bad"]) + "\n")
    loaded = line_jobs.load_archive_folder(spark, str(tmp_path))
    assert sorted((r.file_name, r.line_no, r.id_str) for r in loaded.collect()) == sorted(
        (f"f.{i}", n, str(i)) for i in range(40) for n in (1, 2))
    assert len(loaded.inputFiles()) == 2


def test_retweet_share_counts_first_deliveries(spark, tmp_path):
    # made-up posts; the second delivery of post 1 does not count
    posts = [(1, "f.1", "1704103200000", "x", None), (1, "f.2", "1704103200000", None, None),
             (2, "f.1", "1704103200000", None, "y"), (3, "f.2", "1704103200000", None, None),
             (4, "f.2", "1704103200000", "x", "y"), (5, "f.2", None, "x", None)]
    df = spark.createDataFrame(posts, "id long, file_name string, timestamp_ms string, r string, q string")
    nested = [F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("text"))).alias(name)
              for c, name in (("r", "retweeted_status"), ("q", "quoted_status"))]
    df.select("id", "file_name", "timestamp_ms", *nested).write.parquet(str(tmp_path / "tweets.parquet"))
    rows = archive_jobs.retweet_share_by_day(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2024, 1, 1), 4, 2, 1, 0.5)]
