"""Jobs whose results are checked by brute force, by laws or against held-out accuracy."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck, term_bucket
from postpulse.operators import ranking, sketches
from postpulse.plans import archive_jobs as aj
from postpulse.plans import corpus_jobs as cj
from postpulse.plans import line_jobs as lj
from postpulse.plans import model_jobs as mj

# Examples from Porter's 1980 paper.
PORTER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "cats": "cat", "feed": "feed", "agreed": "agre",
    "plastered": "plaster", "bled": "bled", "motoring": "motor", "sing": "sing", "conflated": "conflat",
    "troubled": "troubl", "sized": "size", "hopping": "hop", "tanned": "tan", "falling": "fall",
    "hissing": "hiss", "fizzed": "fizz", "failing": "fail", "filing": "file", "happy": "happi", "sky": "sky",
    "relational": "relat", "conditional": "condit", "rational": "ration", "valenci": "valenc",
    "digitizer": "digit", "conformabli": "conform", "radicalli": "radic", "differentli": "differ",
    "vileli": "vile", "analogousli": "analog", "vietnamization": "vietnam", "predication": "predic",
    "operator": "oper", "feudalism": "feudal", "decisiveness": "decis", "hopefulness": "hope",
    "callousness": "callous", "formaliti": "formal", "sensitiviti": "sensit", "sensibiliti": "sensibl",
    "triplicate": "triplic", "formative": "form", "formalize": "formal", "electriciti": "electr",
    "electrical": "electr", "hopeful": "hope", "goodness": "good", "revival": "reviv", "allowance": "allow",
    "inference": "infer", "airliner": "airlin", "gyroscopic": "gyroscop", "adjustable": "adjust",
    "defensible": "defens", "irritant": "irrit", "replacement": "replac", "adjustment": "adjust",
    "dependent": "depend", "adoption": "adopt", "homologou": "homolog", "communism": "commun",
    "activate": "activ", "angulariti": "angular", "homologous": "homolog", "effective": "effect",
    "bowdlerize": "bowdler", "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control",
    "roll": "roll", "generalizations": "gener",
}

ASCII_WORD = re.compile(r"[A-Za-z0-9_]+")


def test_term_hash_matches_hashing_tf(spark):
    terms = ["win", "golf", "great", "a", "ab", "abc", "abcd", "abcde", "springopen", "x_1", "café"]
    assert term_bucket("win", 3000) == 1398
    assert term_bucket("golf", 3000) == 1711
    assert term_bucket("great", 3000) == 750
    df = spark.createDataFrame([([t],) for t in terms], "terms array<string>")
    vecs = HashingTF(inputCol="terms", outputCol="v", numFeatures=3000).transform(df).collect()
    for t, r in zip(terms, vecs):
        assert list(r.v.indices) == [term_bucket(t, 3000)]


def _corpus_terms(folder: str) -> list[tuple[int, int, list[str]]]:
    con = duck(folder)
    stop = {w for (w,) in con.execute("SELECT lower(word) FROM stopwords").fetchall()}
    out = []
    for polarity, id_, text in con.execute("SELECT polarity, id, text FROM corpus").fetchall():
        tokens = [t for t in ASCII_WORD.findall(text.lower()) if t not in stop]
        out.append((polarity, id_, tokens))
    return out


def test_hashing_tf_brute_force(spark, sf001):
    expected = []
    for polarity, id_, terms in _corpus_terms(sf001):
        for b, n in Counter(term_bucket(t, 3000) for t in terms).items():
            expected.append((polarity, id_, b, float(n)))
    assert_same_rows(cj.hashed_term_counts(spark, sf001).collect(), expected)


def test_tf_idf_brute_force(spark, sf001):
    rows = _corpus_terms(sf001)
    counts = [(p, i, Counter(term_bucket(t, 3000) for t in terms)) for p, i, terms in rows]
    df = Counter(b for _, _, c in counts for b in c)
    n = len(rows)
    expected = [(p, i, b, k * math.log((n + 1) / (df[b] + 1))) for p, i, c in counts for b, k in c.items()]
    assert_same_rows(cj.tf_idf_weights(spark, sf001).collect(), expected, digits=6)


def _nb_by_formula(folder: str):
    rows = [(p, i, terms) for p, i, terms in _corpus_terms(folder) if p in (0, 4)]
    n = len(rows)
    counts = [(0 if p == 0 else 1, Counter(term_bucket(t, 3000) for t in terms)) for p, _, terms in rows]
    df = Counter(b for _, c in counts for b in c)
    idf = np.array([math.log((n + 1) / (df.get(b, 0) + 1)) for b in range(3000)])
    s = np.zeros((2, 3000))
    n_c = np.zeros(2)
    for c, cnt in counts:
        n_c[c] += 1
        for b, k in cnt.items():
            s[c, b] += k * idf[b]
    prior = np.log((n_c + 1) / (n + 2))
    like = np.log((s + 1) / (s.sum(axis=1, keepdims=True) + 3000))
    return prior, like, idf


def test_train_naive_bayes_matches_formulas(spark, sf001):
    prior, like, _ = _nb_by_formula(sf001)
    expected = [(float(c), -1, prior[c]) for c in range(2)]
    expected += [(float(c), j, like[c, j]) for c in range(2) for j in range(3000)]
    assert_same_rows(mj.naive_bayes_parameters(spark, sf001).collect(), expected, digits=6)


def test_predict_sentiment_matches_formulas(spark, sf001):
    prior, like, idf = _nb_by_formula(sf001)
    con = duck(sf001)
    stop = {w for (w,) in con.execute("SELECT lower(word) FROM stopwords").fetchall()}
    expected = []
    for id_, file_name, text in con.execute("SELECT id, file_name, text FROM tweets WHERE text IS NOT NULL").fetchall():
        x = np.zeros(3000)
        for t in ASCII_WORD.findall(text.lower()):
            if t not in stop:
                x[term_bucket(t, 3000)] += 1
        score = prior + like @ (x * idf)
        p1 = 1.0 / (1.0 + math.exp(score[0] - score[1]))
        expected.append((id_, file_name, 1.0 if score[1] > score[0] else 0.0, p1))
    assert_same_rows(mj.predict_archive(spark, sf001).collect(), expected, digits=6)


def test_persisted_model_scores_like_the_fitted_one(spark, sf001, tmp_path):
    loaded = mj.persist_and_score(spark, sf001, str(tmp_path / "model")).collect()
    direct = mj.predict_archive(spark, sf001).collect()
    assert_same_rows(loaded, direct, digits=12)
    assert all(0.0 <= r.p_positive <= 1.0 and (r.prediction == 1.0) == (r.p_positive > 0.5) for r in loaded)


@pytest.mark.parametrize(
    "job,test_share,beats_majority",
    [(mj.nb_unigram_tfidf, (0.27, 0.33), True), (mj.nb_unigram_counts, (0.37, 0.43), True), (mj.nb_bigram_tfidf, (0.27, 0.33), False)],
)
def test_holdout_experiments(spark, job, test_share, beats_majority):
    from table_checks import data_root

    folder = str(data_root() / "sf0.1")
    r = job(spark, folder).first()
    assert r.n_train + r.n_test == r.n_rows
    assert test_share[0] <= r.n_test / r.n_rows <= test_share[1]
    assert 0.0 <= r.accuracy <= 1.0
    if beats_majority:
        assert r.accuracy > 0.6


def test_unigram_counts_beats_majority_of_its_test_rows(spark, sf001):
    from postpulse.operators.sampling import split_side
    from postpulse.plans.common import labelled_rows, table

    r = mj.nb_unigram_counts(spark, sf001).first()
    rows = labelled_rows(table(spark, sf001, "corpus")).withColumn("side", split_side(F.col("id"), 0.6, 1234))
    test = rows.where("side = 'test'").groupBy("label").count().collect()
    majority = max(x["count"] for x in test) / sum(x["count"] for x in test)
    assert r.n_test == sum(x["count"] for x in test)
    assert r.accuracy > majority


def test_cross_validation_laws(spark, sf001):
    rows = mj.cross_validate(spark, sf001).collect()
    folds = {}
    for r in rows:
        assert folds.setdefault(r.id, r.fold) == r.fold
    assert {r.fold for r in rows} == set(range(10))
    right = sum((r.prediction == 1.0) == (r.polarity == 4) for r in rows) / len(rows)
    majority = max(Counter(r.polarity for r in rows).values()) / len(rows)
    assert right > majority
    eligible = duck(sf001).execute("SELECT count(*) FROM corpus WHERE polarity IN (0, 4)").fetchone()[0]
    assert len(rows) == eligible


def test_word2vec_vectors(spark):
    from table_checks import data_root

    folder = str(data_root() / "sf0.001")
    rows = mj.word2vec_vectors(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/corpus.parquet").count()
    pairs = {r.id: r for r in cj.word_pairs_corpus(spark, folder).collect()}
    by_terms = {}
    for r in rows:
        assert len(r.vector) == 1000 and all(math.isfinite(v) for v in r.vector)
        key = tuple(pairs[r.id].grams)
        if not key:
            assert all(v == 0.0 for v in r.vector)
        if key in by_terms:
            assert by_terms[key] == r.vector
        by_terms[key] = r.vector


def test_train_logistic_laws(spark, sf001):
    rows = mj.train_logistic(spark, sf001).collect()
    assert all(0.0 <= r.p_negative <= 1.0 for r in rows)
    assert all(r.prediction == (1.0 if r.p_negative < 0.5 else 0.0) for r in rows)
    right = sum((r.prediction == 1.0) == (r.polarity == 4) for r in rows) / len(rows)
    majority = max(Counter(r.polarity for r in rows).values()) / len(rows)
    assert right > majority
    stems = {r.id: tuple(sorted(Counter(r.stems).items())) for r in cj.stem_corpus(spark, sf001).collect()}
    seen = {}
    for r in rows:
        key = stems[r.id]
        if key in seen:
            assert abs(seen[key] - r.p_negative) < 1e-9
        seen[key] = r.p_negative


def test_weak_label_and_rank(spark, sf001):
    rows = mj.weak_label_and_rank(spark, sf001).collect()
    labels = {r.id: r.label for r in aj.weak_label_archive(spark, sf001).collect()}
    texts = {id_ for (id_,) in duck(sf001).execute("SELECT DISTINCT id FROM tweets WHERE text IS NOT NULL").fetchall()}
    assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
    assert {r.id for r in rows} <= set(labels)
    assert all(r.label == labels[r.id] and 0.0 <= r.p_negative <= 1.0 for r in rows)
    ordered = sorted(rows, key=lambda r: r.rank)
    assert all((a.p_negative, -a.id) >= (b.p_negative, -b.id) for a, b in zip(ordered, ordered[1:]))
    assert len(rows) >= len(texts) * 0.9


def test_sample_exact(spark, sf001):
    rows = cj.sample_corpus(spark, sf001).collect()
    assert len(rows) == 40_000
    corpus = duck(sf001).execute("SELECT polarity, id, date, query, user_name, text FROM corpus").fetchall()
    assert set(map(tuple, rows)) <= set(corpus)
    share = Counter(r.polarity for r in rows)
    base = Counter(r[0] for r in corpus)
    for p in base:
        assert abs(share[p] / len(rows) - base[p] / len(corpus)) <= 0.01
    from postpulse.operators.sampling import sample_exact
    from postpulse.plans.common import table

    shuffled = table(spark, sf001, "corpus").repartition(13, "text").select("polarity", "id", "date", "query", "user_name", "text")
    assert Counter(map(tuple, sample_exact(shuffled).collect())) == Counter(map(tuple, rows))


def test_split_shares(spark):
    from table_checks import data_root

    rows = cj.split_corpus(spark, str(data_root() / "sf0.1")).select("id", "polarity", "side").distinct().collect()
    sides = {}
    for r in rows:
        assert sides.setdefault(r.id, r.side) == r.side
    share = sum(s == "train" for s in sides.values()) / len(sides)
    assert 0.69 <= share <= 0.71


def test_approx_distinct_within_bounds(spark, sf001):
    exact = dict(
        duck(sf001).execute(
            "SELECT DATE '1970-01-01' + CAST(CAST(timestamp_ms AS BIGINT) // 86400000 AS INTEGER), count(DISTINCT id) "
            "FROM tweets WHERE regexp_full_match(timestamp_ms, '[0-9]+') GROUP BY 1"
        ).fetchall()
    )
    for r in aj.approx_distinct_posts_by_day(spark, sf001).collect():
        d = exact[r.day]
        assert abs(r.n_est - d) <= (2 if d < 100 else 0.05 * d)


def test_heavy_hitters_bounds(spark, sf001):
    terms = aj._day_terms(spark, sf001).persist()
    exact = {(r.day, r.term): r.n for r in terms.groupBy("day", "term").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = Counter()
    for (day, _), n in exact.items():
        totals[day] += n
    got = {(r.day, r.term): r.n_est for r in sketches.heavy_hitters_by_day(terms.repartition(7)).collect()}
    for (day, term), n in exact.items():
        if n >= 0.01 * totals[day]:
            assert (day, term) in got
    for (day, term), est in got.items():
        assert exact[(day, term)] >= 0.005 * totals[day]
        assert abs(est - exact[(day, term)]) <= 0.001 * totals[day]


def test_heavy_hitters_with_tiny_counters(spark):
    # made-up terms; k = 10 counters per day forces the summaries to shrink
    rows = [("2026-05-01", f"t{i % 37}") for i in range(2000)] + [("2026-05-01", "hot")] * 3000
    df = spark.createDataFrame(rows, "day string, term string").withColumn("day", F.to_date("day")).repartition(5)
    got = {r.term: r.n_est for r in sketches.heavy_hitters_by_day(df, support=0.3, error=0.1).collect()}
    assert set(got) == {"hot"} and 3000 - 500 <= got["hot"] <= 3000


def test_global_row_number_matches_window(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), F.col("id").alias("b")).repartition(9)
    numbered = ranking.global_row_number(df, [F.col("a").desc(), F.col("b").asc()], "n").collect()
    expected = df.withColumn("n", F.row_number().over(Window.orderBy(F.col("a").desc(), F.col("b").asc()))).collect()
    assert sorted(map(tuple, numbered)) == sorted((r.a, r.b, r.n) for r in expected)


def test_merge_is_idempotent_and_batch_independent(spark, sf001, tmp_path):
    from postpulse.operators import merge
    from postpulse.plans.common import table

    tweets = table(spark, sf001, "tweets")
    files = sorted(r.file_name for r in tweets.select("file_name").distinct().collect())
    root = str(tmp_path / "table")
    for chunk in (files[:50], files[50:200], files[:300], files):
        merge.merge_batch(spark, tweets.where(F.col("file_name").isin(chunk)), root)
    v = merge.current_version(spark, root)
    merge.merge_batch(spark, tweets, root)
    assert merge.current_version(spark, root) == v
    stepwise = merge.post_table_view(merge.read_post_table(spark, root)).collect()
    whole = lj.merge_archive(spark, sf001).collect()
    assert_same_rows(stepwise, whole)
    expected = duck(sf001).execute(
        """
        WITH o AS (SELECT *, TRY_CAST(regexp_extract(file_name, '\\.([^.]*)$', 1) AS DECIMAL(38,0)) AS seq FROM tweets)
        SELECT id, arg_min(file_name, (seq, file_name)), arg_max(file_name, (seq, file_name)),
               arg_min(created_at, (seq, file_name)), arg_min(text, (seq, file_name)),
               arg_min("user".screen_name, (seq, file_name)), count(*)
        FROM o GROUP BY id
        """
    ).fetchall()
    assert_same_rows(whole, expected)
