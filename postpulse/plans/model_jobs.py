"""Training, evaluating, saving and applying sentiment models.

Every classifier is an MLlib pipeline from raw text to prediction, so the
model a scoring job loads already holds its cleaning, tokenizing, stop words,
hashing and IDF weights. Splits are hashes of the post id, so they do not
change with partitioning, and all rows of one id land on one side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.functions import times
from postpulse.functions.hashing import with_bucket_counts
from postpulse.models import logistic
from postpulse.models import pipelines as mp
from postpulse.operators import dedupe, embeddings, labeling, ranking, series
from postpulse.operators.sampling import fold_of, sample_exact, split_side
from postpulse.plans.archive_jobs import FIRST_POSTS_WITH_COUNTS_CTES
from postpulse.plans.common import labelled_rows, replace_rule_list, stopword_list, table
from postpulse.plans.corpus_jobs import TERM_BUCKET_CTES, top_terms_vocabulary
from postpulse.session import checkpoint_root, new_work_dir
from postpulse.sources import archive, arff, corpus as corpus_src, predictions


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "corpus")


def _experiment(rows: DataFrame, pipeline: Pipeline, train: float, seed: int = 1234, sample: int | None = None,
                with_features: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Fit on the train side of an id split, score the test side; one summary row.

    The summary is four scalars, computed here so the cached split can be
    released before returning.

    With ``sample`` the model is fitted on exactly that many rows drawn with
    replacement from the train side (the test side is never sampled from).
    ``with_features`` adds features too wide to be stored; either side passes through it once.
    """
    sided = rows.withColumn("side", split_side(F.col("id"), train, seed)).persist()
    fit_rows = sided.where(F.col("side") == "train")
    if sample is not None:
        fit_rows = sample_exact(fit_rows, sample)
    test_rows = sided.where(F.col("side") == "test")
    if with_features:
        model, test_rows = pipeline.fit(with_features(fit_rows)), with_features(test_rows)
    else:
        model = mp.fit(pipeline, fit_rows)
    tested = model.transform(test_rows).select("side", "label", "prediction")
    trained = sided.where(F.col("side") == "train").select("side", "label", F.lit(None).cast("double").alias("prediction"))
    is_test = F.col("side") == "test"
    summary = tested.unionByName(trained).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.count_if(is_test & (F.col("prediction") == F.col("label"))).alias("_right"),
    ).first()
    sided.unpersist()
    accuracy = summary["_right"] / summary["n_test"] if summary["n_test"] else None
    return rows.sparkSession.createDataFrame(
        [(summary["n_rows"], summary["n_train"], summary["n_test"], accuracy)],
        "n_rows BIGINT, n_train BIGINT, n_test BIGINT, accuracy DOUBLE",
    )


def _eligible(spark: SparkSession, folder: str, min_clean_chars: int | None = None) -> DataFrame:
    rows = labelled_rows(_corpus(spark, folder)).select("id", "polarity", "label", "text")
    if min_clean_chars is not None:
        rows = rows.where(F.length(tx.clean_training_text(F.col("text"))) >= min_clean_chars)
    return rows


def nb_unigram_tfidf(spark: SparkSession, folder: str, sample: int | None = None) -> DataFrame:
    """Hold-out accuracy of cleaned unigram TF-IDF Naive Bayes, 70/30 by id.

    ``sample`` (for example 40,000) fits on a with-replacement sample of the
    train side instead of all of it.
    """
    rows = _eligible(spark, folder, min_clean_chars=2)
    return _experiment(rows, mp.hashed_tfidf_nb(stopword_list(spark, folder), clean=True), 0.7, sample=sample)


def nb_bigram_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of cleaned word-pair TF-IDF Naive Bayes, 70/30 by id."""
    rows = _eligible(spark, folder)
    return _experiment(rows, mp.hashed_tfidf_nb(stopword_list(spark, folder), clean=True, n=2), 0.7)


def nb_unigram_counts(spark: SparkSession, folder: str, vocab_size: int = mp.NUM_FEATURES) -> DataFrame:
    """Hold-out accuracy of Naive Bayes on counts of the top training terms, 60/40 by id."""
    stop = stopword_list(spark, folder)
    rows = _eligible(spark, folder)
    sided = rows.withColumn("side", split_side(F.col("id"), 0.6, 1234))
    stages, terms = mp.text_stages(stop, clean=True)
    prep = Pipeline(stages=stages).fit(sided.limit(0))
    train_terms = prep.transform(sided.where(F.col("side") == "train"))
    vocab = [r.term for r in top_terms_vocabulary(train_terms, terms, vocab_size).orderBy("index").collect()]
    pipeline = Pipeline(
        stages=[
            *stages,
            CountVectorizerModel.from_vocabulary(vocab, inputCol=terms, outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
        ]
    )
    return _experiment(rows, pipeline, 0.6)


def _word_pairs(rows: DataFrame, stop: list[str], clean: bool = False) -> DataFrame:
    """``rows`` with their word pairs as ``grams`` in place of the text."""
    stages, terms = mp.text_stages(stop, clean=clean, n=2)
    return Pipeline(stages=stages).fit(rows.limit(0)).transform(rows).select(*[c for c in rows.columns if c != "text"], terms)


def _with_pair_features(pairs: DataFrame, vectors: DataFrame, components: np.ndarray) -> DataFrame:
    """``pairs`` with the mean embeddings of their word pairs as ``features``."""
    rows = embeddings.mean_vectors(pairs, "grams", vectors, components)
    # With the width declared, fitting need not compute a first row to learn it.
    width = {"ml_attr": {"num_attrs": len(components)}}
    return rows.withColumn("features", array_to_vector("vector").alias("features", metadata=width)).drop("vector")


def nb_word2vec(spark: SparkSession, folder: str, size: int = 1000) -> DataFrame:
    """Hold-out accuracy of Gaussian Naive Bayes on averaged word-pair embeddings.

    Embeddings are learned without labels from all rows, so every pair has one.
    """
    pairs = _word_pairs(_eligible(spark, folder), stopword_list(spark, folder), clean=True)
    vectors = embeddings.term_vectors(pairs, "grams", size)
    components = embeddings.principal_components(vectors, size)
    return _experiment(pairs, Pipeline(stages=[NaiveBayes(modelType="gaussian")]), 0.7,
                       with_features=lambda rows: _with_pair_features(rows, vectors, components))


def corpus_model(spark: SparkSession, folder: str):
    """Unigram TF-IDF Naive Bayes fitted on every negative and positive corpus row."""
    rows = labelled_rows(_corpus(spark, folder)).select("id", "label", "text")
    return mp.fit(mp.hashed_tfidf_nb(stopword_list(spark, folder)), rows)


def naive_bayes_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Log priors (bucket -1) and per-bucket log likelihoods of the corpus model."""
    model = corpus_model(spark, folder)
    pi, theta = mp.naive_bayes_log_probabilities(model)
    rows = []
    for c, prior in enumerate(pi):
        rows.append((float(c), -1, float(prior)))
        rows.extend((float(c), j, float(v)) for j, v in enumerate(theta[c]))
    return spark.createDataFrame(rows, "class DOUBLE, bucket INT, log_prob DOUBLE")


def _score_tweets(model, tweets: DataFrame) -> DataFrame:
    scored = model.transform(tweets.where(F.col("text").isNotNull()).select("id", "file_name", "text"))
    return scored.select("id", "file_name", "prediction", mp.class_probability(F.col("probability"), 1).alias("p_positive"))


def predict_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived post scored by the Naive Bayes model fitted on the whole corpus."""
    return _score_tweets(corpus_model(spark, folder), table(spark, folder, "tweets"))


def persist_and_score(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit, save the whole pipeline, load it in a new session and score the archive with it."""
    model = corpus_model(spark, folder)
    target = path or f"{new_work_dir(spark, 'model')}/nb-tfidf"
    mp.save_model(model, target)
    other = spark.newSession()
    loaded = PipelineModel.read().session(other).load(target)
    tweets = table(other, folder, "tweets")
    return _score_tweets(loaded, tweets)


def weak_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: posts the word lists label, and how many of them the corpus model predicts alike."""
    tweets = table(spark, folder, "tweets").withColumn("full_text", archive.full_text())
    ms = times.epoch_ms("timestamp_ms")
    posts = dedupe.first_delivery(tweets, ["text", "timestamp_ms", "full_text"]).where(F.col("text").isNotNull() & ms.isNotNull())
    posts = posts.withColumn("day", times.utc_day(ms))
    counted = labeling.lexicon_counts(
        posts, F.col("full_text"), table(spark, folder, "lexicon"), keep=["text", "day"]).where("n_pos <> n_neg")
    scored = corpus_model(spark, folder).transform(counted)
    agree = (F.col("prediction") == 1.0) == (F.col("n_pos") > F.col("n_neg"))
    daily = scored.groupBy("day").agg(F.count(F.lit(1)).alias("n_labelled"), F.count_if(agree).alias("n_agree"))
    return daily.select("day", "n_labelled", "n_agree", (F.col("n_agree") / F.col("n_labelled")).alias("agreement"))


def compare_models(spark: SparkSession, folder: str, path: str | None = None, train: float = 0.7, seed: int = 1234) -> DataFrame:
    """Hold-out accuracy of the competing classifiers on one split by id, best first.

    Every model is fitted on the same train rows. The most accurate one is saved
    with all its feature stages in ``path`` (default: a new folder), ready for
    :func:`postpulse.models.pipelines.load_model`; embeddings lie beside it in
    the tables ``<path>-term-vectors`` and ``<path>-components``.
    """
    stop = stopword_list(spark, folder)
    pipelines = {
        "unigram_counts": mp.vocabulary_counts_nb(stop),
        "unigram_tfidf": mp.hashed_tfidf_nb(stop),
        "bigram_tfidf": mp.hashed_tfidf_nb(stop, n=2),
        "word2vec": Pipeline(stages=[NaiveBayes(modelType="gaussian")]),
        "logistic": mp.stemmed_logistic(stop),
    }
    rows = _eligible(spark, folder).withColumn("side", split_side(F.col("id"), train, seed)).persist()
    sizes = {r["side"]: r["count"] for r in rows.groupBy("side").count().collect()}
    n_train, n_test = sizes.get("train", 0), sizes.get("test", 0)
    pairs = _word_pairs(rows, stop)
    vectors = embeddings.term_vectors(pairs.where("side = 'train'"), "grams")
    components = embeddings.principal_components(vectors)
    fitted, right = {}, {}
    for name, pipeline in pipelines.items():
        train_rows, test_rows = (
            _with_pair_features(pairs.where(F.col("side") == side), vectors, components) if name == "word2vec"
            else rows.where(F.col("side") == side) for side in ("train", "test"))
        fitted[name] = pipeline.fit(train_rows)
        right[name] = fitted[name].transform(test_rows).where("prediction = label").count()
    rows.unpersist()
    order = sorted(pipelines, key=lambda name: (-right[name], name))
    target = path or f"{new_work_dir(spark, 'best-model')}/model"
    mp.save_model(fitted[order[0]], target)
    if order[0] == "word2vec":
        vectors.write.parquet(f"{target}-term-vectors")
        rows = [(i, row) for i, row in enumerate(components.tolist())]
        spark.createDataFrame(rows, "slot INT, components ARRAY<DOUBLE>").write.parquet(f"{target}-components")
    return spark.createDataFrame(
        [(i, name, n_train + n_test, n_train, n_test, right[name] / n_test if n_test else None) for i, name in enumerate(order, 1)],
        "rank INT, model STRING, n_rows BIGINT, n_train BIGINT, n_test BIGINT, accuracy DOUBLE",
    )


def cross_validate(spark: SparkSession, folder: str, k: int = 10, seed: int = 7) -> DataFrame:
    """Pooled held-out predictions of k-fold unigram TF-IDF Naive Bayes.

    All that a model needs are counts by class and hash bucket, and these add up
    over folds. One aggregate holds them for every fold, and the model that leaves
    a fold out comes from the totals less that fold, so no model is fitted by itself.
    """
    terms = tx.drop_words(tx.ascii_tokens("text"), stopword_list(spark, folder))
    labelled = labelled_rows(_corpus(spark, folder)).withColumn("fold", fold_of(F.col("id"), k, seed))
    checkpoint_root(spark)
    rows = with_bucket_counts(labelled, terms, mp.NUM_FEATURES).select("polarity", "id", "fold", "label", "buckets").checkpoint()
    of_class = [F.col("label") == c for c in (0.0, 1.0)]
    sizes, holders, counts = np.zeros((k, 2)), np.zeros((k, mp.NUM_FEATURES)), np.zeros((k, 2, mp.NUM_FEATURES))
    for r in rows.groupBy("fold").agg(*[F.count_if(c) for c in of_class]).collect():
        sizes[r[0]] = r[1:]
    by_bucket = rows.select("fold", "label", F.inline("buckets")).groupBy("fold", "bucket")
    for r in by_bucket.agg(F.count("*"), *[F.sum(F.when(c, F.col("count")).otherwise(0.0)) for c in of_class]).collect():
        holders[r[0], r[1]], counts[r[0], :, r[1]] = r[2], r[3:]
    sizes, holders, counts = (of_folds.sum(0) - of_folds for of_folds in (sizes, holders, counts))
    idf = np.log((sizes.sum(1)[:, None] + 1) / (holders + 1))
    weighed = counts * idf[:, None] + 1.0  # smoothing 1
    likely = np.log(weighed) - np.log(weighed.sum(2, keepdims=True))
    slopes, start = idf * (likely[:, 1] - likely[:, 0]), np.log(sizes[:, 1] + 1) - np.log(sizes[:, 0] + 1)
    models = spark.createDataFrame(
        [(f, float(start[f]), slopes[f].tolist()) for f in range(k)], "fold INT, start DOUBLE, slopes ARRAY<DOUBLE>")
    score = F.aggregate("buckets", F.col("start"), lambda total, b: total + b["count"] * F.get("slopes", b["bucket"]))
    return rows.join(F.broadcast(models), "fold").select(
        "polarity", "id", "fold", F.when(score > 0, 1.0).otherwise(0.0).alias("prediction"))


def word2vec_vectors(spark: SparkSession, folder: str, size: int = 1000) -> DataFrame:
    """Averaged word-pair embeddings of each corpus row."""
    rows = _corpus(spark, folder).select("polarity", "id", "text")
    pairs = _word_pairs(rows, stopword_list(spark, folder))
    vectors = embeddings.term_vectors(pairs, "grams", size)
    return embeddings.mean_vectors(pairs, "grams", vectors, embeddings.principal_components(vectors, size))


def _stemmed_posts(rows: DataFrame, stop: list[str], rules: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """``rows`` with a number as ``post`` and their stems as ``terms``, stored so that both stay the same."""
    stages, terms = mp.text_stages(stop, stem=True, rules=rules)
    stemmed = Pipeline(stages=stages).fit(rows.limit(0)).transform(rows)
    checkpoint_root(rows.sparkSession)
    return stemmed.select(*rows.columns, F.col(terms).alias("terms"), F.monotonically_increasing_id().alias("post")).checkpoint()


def _with_p_negative(posts: DataFrame, y: Column) -> DataFrame:
    """``posts`` with ``p_negative`` from a logistic regression on their terms, fitted to the rows where ``y`` is known."""
    known = posts.select("post", y.alias("y"), "terms").where("y IS NOT NULL")
    weights = logistic.fit_logistic(known)
    scores = logistic.score_posts(posts.select("post", "terms"), weights).select("post", (1 / (1 + F.exp("weight"))).alias("p_negative"))
    return posts.join(scores, "post")


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression on stem counts of the corpus, applied to its rows."""
    rows = labelled_rows(_corpus(spark, folder)).select("polarity", "id", "label", "text")
    scored = _with_p_negative(_stemmed_posts(rows, stopword_list(spark, folder)).drop("text"), F.col("label"))
    return scored.select("polarity", "id", "p_negative", F.when(F.col("p_negative") < 0.5, 1.0).otherwise(0.0).alias("prediction"))


def read_lexicon_table(spark: SparkSession, folder: str) -> DataFrame:
    """The word lists as clean ``(term, polarity)`` pairs."""
    return corpus_src.read_lexicon(table(spark, folder, "lexicon"))


def event_sentiment(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Flagship: positive posts per UTC day, scored by a saved corpus model.

    Trains cleaned unigram TF-IDF Naive Bayes on the corpus and saves the
    whole pipeline; the scoring step loads it, scores every archived line
    that is a post with text and time, stores the scored posts partitioned by
    day and counts them per day, days without posts included.
    """
    stop = stopword_list(spark, folder)
    out = work or new_work_dir(spark, "event-sentiment")
    train = _eligible(spark, folder, min_clean_chars=2).select("id", "label", "text")
    model_path = mp.save_model(mp.fit(mp.hashed_tfidf_nb(stop, clean=True), train), f"{out}/model")

    model = mp.load_model(model_path)
    parsed = archive.parse_lines(table(spark, folder, "raw_lines").select("file_name", "line_no", "line"))
    p = F.col("post")
    posts = parsed.where(archive.is_json_object(parsed)).select(
        "file_name",
        "line_no",
        p["id_str"].alias("id_str"),
        p["text"].alias("text"),
        p["timestamp_ms"].alias("timestamp_ms"),
    ).where(F.col("text").isNotNull() & times.epoch_ms("timestamp_ms").isNotNull())
    scored = model.transform(posts).select("file_name", "line_no", "id_str", "timestamp_ms", "prediction")
    stored = predictions.write_predictions(predictions.with_day(scored, "timestamp_ms"), f"{out}/scored")
    daily = series.daily_counts(
        predictions.read_predictions(spark, stored).withColumn("_ms", times.epoch_ms("timestamp_ms"))
    )
    return series.fill_days(daily, zero_cols=("n_posts", "n_positive")).select("day", "n_posts", "n_positive")


WEAK_PREDICTION_ATTRIBUTES = [("id", "numeric"), ("text", "string"), ("label", "string"), ("p_negative", "numeric")]


def weak_label_and_rank(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Weak labels, a logistic model trained on them, and every post by falling negative probability.

    Posts are first deliveries with text. Labels come from emoticons, then
    word lists; labelled posts train an L2 logistic regression on stem counts
    of the rule-rewritten text. All posts are scored and ranked, and the
    ranking is also saved as an ARFF file.
    """
    out = work or new_work_dir(spark, "weak-label")
    stop = stopword_list(spark, folder)
    rules = replace_rule_list(spark, folder)
    tweets = table(spark, folder, "tweets").where(F.col("text").isNotNull())
    posts = dedupe.first_delivery(tweets, ["file_name", "text", "extended_tweet"])
    labelled = labeling.weak_label(posts, table(spark, folder, "emoticons"), table(spark, folder, "lexicon"))
    stemmed = _stemmed_posts(labelled.select("id", "text", "label"), stop, rules)
    scored = _with_p_negative(stemmed, F.when(F.col("label") == "pos", 1.0).when(F.col("label") == "neg", 0.0))
    ranked = ranking.global_row_number(
        scored.select("id", "text", "label", "p_negative"), [F.col("p_negative").desc(), F.col("id").asc()], "rank"
    )
    result = ranked.select(F.col("rank").cast("bigint"), "id", "text", "label", "p_negative")
    line = F.concat_ws(
        ",",
        arff.integer_value(F.col("id")),
        arff.quote_string(F.col("text")),
        arff.quote_string(F.col("label")),
        arff.plain_number(F.col("p_negative")),
    )
    lines = result.select("rank", line.alias("line"))
    header = arff.header_lines("weak_label_predictions", WEAK_PREDICTION_ATTRIBUTES, 1, 0, 0)
    arff.write_arff(arff.arff_lines(lines, [F.col("rank").asc()], header), f"{out}/predictions.arff")
    return result



# Reference SQL (DuckDB, tables as views under their names) stating what the
# corpus Naive Bayes model learns and predicts, from its formulas: TF-IDF
# x = count * ln((N + 1) / (df + 1)); log prior ln((n_c + 1) / (N + 2));
# log likelihood ln((s[c,j] + 1) / (sum_j s[c,j] + 3000)).

def token_list_sql(text: str) -> str:
    """SQL for the stop-word-free lower-case ASCII tokens of a text expression."""
    return (
        "list_filter(regexp_extract_all(lower(replace(" + text + ", 'İ', 'i' || chr(775))), '[A-Za-z0-9_]+'), "
        "lambda t: NOT list_contains(sw.words, t))"
    )


def training_clean_sql(text: str) -> str:
    """SQL for the training cleaner applied to a text expression."""
    return (
        "array_to_string(list_filter(list_transform(string_split(" + text + ", ' '), lambda w: "
        "CASE WHEN contains(w, 'http') OR contains(w, 'www.') THEN 'URL' "
        "WHEN starts_with(w, '@') OR starts_with(w, '#') THEN NULL "
        "ELSE replace(translate(w, '.,;', ''), '''t', ' not') END), lambda x: x IS NOT NULL), ' ')"
    )


def naive_bayes_ctes(rows: str, posts: str) -> str:
    """CTEs fitting the corpus Naive Bayes on ``rows(rid, c, terms)`` and scoring ``posts(tid, ..., terms)``."""
    return (
        "sw AS (SELECT list(lower(word)) AS words FROM stopwords),\n"
        "rows AS (" + rows + "),\n"
        "occ AS (SELECT rid, c, unnest(terms) AS term FROM rows),\n"
        "posts AS (" + posts + "),\n"
        "post_occ AS (SELECT tid, unnest(terms) AS term FROM posts),\n"
        "vocab AS (SELECT term FROM occ UNION SELECT term FROM post_occ),\n"
        + TERM_BUCKET_CTES
        + r""",
counts AS (SELECT rid, c, bucket, CAST(count(*) AS DOUBLE) AS cnt FROM occ JOIN term_bucket USING (term) GROUP BY rid, c, bucket),
n_rows AS (SELECT count(*) AS n FROM rows),
doc_freq AS (SELECT bucket, count(*) AS df FROM counts GROUP BY bucket),
all_buckets AS (SELECT CAST(unnest(range(0, 3000)) AS INTEGER) AS bucket),
idf AS (SELECT a.bucket, ln((n_rows.n + 1) / (coalesce(d.df, 0) + 1)) AS w
        FROM all_buckets a LEFT JOIN doc_freq d USING (bucket), n_rows),
sums AS (SELECT c, bucket, sum(cnt * w) AS s FROM counts JOIN idf USING (bucket) GROUP BY c, bucket),
grid AS (SELECT k.c, a.bucket FROM (SELECT unnest([0, 1]) AS c) k, all_buckets a),
filled AS (SELECT g.c, g.bucket, coalesce(s.s, 0) AS s FROM grid g LEFT JOIN sums s USING (c, bucket)),
totals AS (SELECT c, sum(s) AS t FROM filled GROUP BY c),
likelihood AS (SELECT c, bucket, ln((s + 1) / (t + 3000)) AS lp FROM filled JOIN totals USING (c)),
priors AS (SELECT c, ln((count(*) + 1) / (max(n_rows.n) + 2)) AS lp FROM rows, n_rows GROUP BY c),
post_counts AS (SELECT tid, bucket, CAST(count(*) AS DOUBLE) AS cnt FROM post_occ JOIN term_bucket USING (term) GROUP BY tid, bucket),
dots AS (
  SELECT p.tid, l.c, sum(p.cnt * i.w * l.lp) AS dot
  FROM post_counts p JOIN idf i USING (bucket) JOIN likelihood l USING (bucket) GROUP BY p.tid, l.c),
post_scores AS (
  SELECT posts.tid, pr.c, pr.lp + coalesce(d.dot, 0) AS score
  FROM posts CROSS JOIN priors pr LEFT JOIN dots d ON d.tid = posts.tid AND d.c = pr.c),
post_predictions AS (
  SELECT tid, max(score) FILTER (WHERE c = 0) AS s0, max(score) FILTER (WHERE c = 1) AS s1
  FROM post_scores GROUP BY tid)
"""
    )


_NB_MODEL = naive_bayes_ctes(
    "SELECT row_number() OVER () AS rid, CASE polarity WHEN 0 THEN 0 ELSE 1 END AS c, "
    + token_list_sql("text")
    + " AS terms FROM corpus, sw WHERE polarity IN (0, 4)",
    "SELECT row_number() OVER () AS tid, id, file_name, " + token_list_sql("text") + " AS terms FROM tweets, sw WHERE text IS NOT NULL",
)

NB_LOG_PROBABILITIES_SQL = r"""
WITH """ + _NB_MODEL + r"""
SELECT CAST(c AS DOUBLE) AS class, bucket, lp AS log_prob FROM likelihood
UNION ALL
SELECT CAST(c AS DOUBLE) AS class, -1 AS bucket, lp AS log_prob FROM priors
"""

NB_ARCHIVE_SCORES_SQL = r"""
WITH """ + _NB_MODEL + r"""
SELECT posts.id, posts.file_name, CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS prediction, 1 / (1 + exp(s0 - s1)) AS p_positive
FROM posts JOIN post_predictions USING (tid)
"""

WEAK_LABEL_AGREEMENT_SQL = r"""
WITH """ + FIRST_POSTS_WITH_COUNTS_CTES + """,
""" + naive_bayes_ctes(
    "SELECT row_number() OVER () AS rid, CASE polarity WHEN 0 THEN 0 ELSE 1 END AS c, "
    + token_list_sql("text")
    + " AS terms FROM corpus, sw WHERE polarity IN (0, 4)",
    "SELECT row_number() OVER () AS tid, n_pos > n_neg AS is_pos, "
    "DATE '1970-01-01' + CAST(CAST(timestamp_ms AS BIGINT) // 86400000 AS INTEGER) AS day, " + token_list_sql("text")
    + " AS terms FROM counted, sw WHERE text IS NOT NULL AND regexp_full_match(timestamp_ms, '[0-9]+') AND n_pos <> n_neg",
) + r"""
SELECT day, count(*) AS n_labelled, count(*) FILTER (WHERE (s1 > s0) = is_pos) AS n_agree, n_agree / n_labelled AS agreement
FROM posts JOIN post_predictions USING (tid) GROUP BY day
"""

_FLAGSHIP_MODEL = naive_bayes_ctes(
    "SELECT row_number() OVER () AS rid, CASE polarity WHEN 0 THEN 0 ELSE 1 END AS c, "
    + token_list_sql(training_clean_sql("text"))
    + " AS terms FROM corpus, sw WHERE polarity IN (0, 4) AND length("
    + training_clean_sql("text")
    + ") >= 2",
    "SELECT row_number() OVER () AS tid, "
    "DATE '1970-01-01' + CAST(CAST(line->>'$.timestamp_ms' AS BIGINT) // 86400000 AS INTEGER) AS day, "
    + token_list_sql(training_clean_sql("line->>'$.text'"))
    + " AS terms FROM raw_lines, sw "
    "WHERE NOT regexp_full_match(line, '\\s*') AND json_valid(line) AND json_type(line) = 'OBJECT' "
    "AND line->>'$.text' IS NOT NULL AND regexp_full_match(line->>'$.timestamp_ms', '[0-9]+')",
)

POSITIVE_POSTS_PER_DAY_SQL = r"""
WITH """ + _FLAGSHIP_MODEL + r""",
daily AS (
  SELECT posts.day, count(*) AS n_posts, count(*) FILTER (WHERE s1 > s0) AS n_positive
  FROM posts JOIN post_predictions USING (tid) GROUP BY posts.day),
days AS (SELECT CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM daily)
SELECT d.day, coalesce(n_posts, 0) AS n_posts, coalesce(n_positive, 0) AS n_positive
FROM days d LEFT JOIN daily USING (day)
"""

_TRAIN_SIDE = "('0x' || substr(md5('1234:' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT % 10000 < 7000"


def _pairs_sql(terms: str) -> str:
    """SQL for adjacent pairs of a term list, joined by one space."""
    return "list_transform(range(1, len(" + terms + ")), lambda i: (" + terms + ")[i] || ' ' || (" + terms + ")[i + 1])"


def _experiment_sql(min_clean_chars: int | None, pairs: bool) -> str:
    terms = token_list_sql(training_clean_sql("text"))
    if pairs:
        terms = _pairs_sql(terms)
    keep = "" if min_clean_chars is None else f" AND length({training_clean_sql('text')}) >= {min_clean_chars}"
    labelled = (
        "SELECT id, CASE polarity WHEN 0 THEN 0 ELSE 1 END AS c, " + _TRAIN_SIDE + " AS is_train, "
        + terms + " AS terms FROM corpus, sw WHERE polarity IN (0, 4)" + keep
    )
    model = naive_bayes_ctes(
        "SELECT row_number() OVER () AS rid, c, terms FROM (" + labelled + ") WHERE is_train",
        "SELECT row_number() OVER () AS tid, c AS label, terms FROM (" + labelled + ") WHERE NOT is_train",
    )
    return (
        "WITH " + model + ",\n"
        "all_rows AS (" + labelled + ")\n"
        "SELECT (SELECT count(*) FROM all_rows) AS n_rows, (SELECT count(*) FROM all_rows WHERE is_train) AS n_train,\n"
        "       count(*) AS n_test, count(*) FILTER (WHERE (s1 > s0) = (label = 1)) / count(*) AS accuracy\n"
        "FROM posts JOIN post_predictions USING (tid)"
    )


UNIGRAM_TFIDF_HOLDOUT_SQL = _experiment_sql(2, pairs=False)
PAIR_TFIDF_HOLDOUT_SQL = _experiment_sql(None, pairs=True)

VOCABULARY_COUNTS_HOLDOUT_SQL = r"""
WITH sw AS (SELECT list(lower(word)) AS words FROM stopwords),
labelled AS (
  SELECT id, CASE polarity WHEN 0 THEN 0 ELSE 1 END AS c,
         ('0x' || substr(md5('1234:' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT % 10000 < 6000 AS is_train,
         """ + token_list_sql(training_clean_sql("text")) + r""" AS terms
  FROM corpus, sw WHERE polarity IN (0, 4)),
train AS (SELECT row_number() OVER () AS rid, c, terms FROM labelled WHERE is_train),
test AS (SELECT row_number() OVER () AS tid, c AS label, terms FROM labelled WHERE NOT is_train),
train_occ AS (SELECT rid, c, unnest(terms) AS term FROM train),
vocab AS (
  SELECT term FROM (SELECT term, count(*) AS n FROM train_occ GROUP BY term)
  ORDER BY n DESC, term LIMIT 3000),
vocab_size AS (SELECT count(*) AS v FROM vocab),
sums AS (SELECT c, term, count(*) AS s FROM train_occ JOIN vocab USING (term) GROUP BY c, term),
grid AS (SELECT k.c, v.term FROM (SELECT unnest([0, 1]) AS c) k, vocab v),
filled AS (SELECT g.c, g.term, coalesce(s.s, 0) AS s FROM grid g LEFT JOIN sums s USING (c, term)),
totals AS (SELECT c, sum(s) AS t FROM filled GROUP BY c),
likelihood AS (SELECT c, term, ln((s + 1) / (t + vocab_size.v)) AS lp FROM filled JOIN totals USING (c), vocab_size),
n_train AS (SELECT count(*) AS n FROM train),
priors AS (SELECT c, ln((count(*) + 1) / (max(n_train.n) + 2)) AS lp FROM train, n_train GROUP BY c),
test_occ AS (SELECT tid, unnest(terms) AS term FROM test),
dots AS (SELECT o.tid, l.c, sum(l.lp) AS dot FROM test_occ o JOIN likelihood l USING (term) GROUP BY o.tid, l.c),
scores AS (
  SELECT t.tid, t.label, pr.c, pr.lp + coalesce(d.dot, 0) AS score
  FROM test t CROSS JOIN priors pr LEFT JOIN dots d ON d.tid = t.tid AND d.c = pr.c),
preds AS (
  SELECT tid, any_value(label) AS label, max(score) FILTER (WHERE c = 0) AS s0, max(score) FILTER (WHERE c = 1) AS s1
  FROM scores GROUP BY tid)
SELECT (SELECT count(*) FROM labelled) AS n_rows, (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
       count(*) FILTER (WHERE (s1 > s0) = (label = 1)) / count(*) AS accuracy
FROM preds
"""

POOLED_FOLD_PREDICTIONS_SQL = r"""
WITH sw AS (SELECT list(lower(word)) AS words FROM stopwords),
rows AS (
  SELECT row_number() OVER () AS rid, polarity, id, CASE polarity WHEN 0 THEN 0 ELSE 1 END AS c,
         CAST(('0x' || substr(md5('fold7:' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT % 10 AS INTEGER) AS fold,
         """ + token_list_sql("text") + r""" AS terms
  FROM corpus, sw WHERE polarity IN (0, 4)),
occ AS (SELECT rid, unnest(terms) AS term FROM rows),
vocab AS (SELECT DISTINCT term FROM occ),
""" + TERM_BUCKET_CTES + r""",
row_counts AS (SELECT rid, bucket, CAST(count(*) AS DOUBLE) AS cnt FROM occ JOIN term_bucket USING (term) GROUP BY rid, bucket),
folds AS (SELECT CAST(unnest(range(0, 10)) AS INTEGER) AS f),
train AS (SELECT f, r.rid, r.c FROM folds, rows r WHERE r.fold <> f),
n_train AS (SELECT f, count(*) AS n FROM train GROUP BY f),
doc_freq AS (SELECT t.f, rc.bucket, count(*) AS df FROM train t JOIN row_counts rc USING (rid) GROUP BY t.f, rc.bucket),
all_buckets AS (SELECT CAST(unnest(range(0, 3000)) AS INTEGER) AS bucket),
idf AS (SELECT n.f, a.bucket, ln((n.n + 1) / (coalesce(d.df, 0) + 1)) AS w
        FROM n_train n CROSS JOIN all_buckets a LEFT JOIN doc_freq d ON d.f = n.f AND d.bucket = a.bucket),
sums AS (SELECT t.f, t.c, rc.bucket, sum(rc.cnt * i.w) AS s
         FROM train t JOIN row_counts rc USING (rid) JOIN idf i ON i.f = t.f AND i.bucket = rc.bucket
         GROUP BY t.f, t.c, rc.bucket),
grid AS (SELECT f, k.c, a.bucket FROM folds, (SELECT unnest([0, 1]) AS c) k, all_buckets a),
filled AS (SELECT g.f, g.c, g.bucket, coalesce(s.s, 0) AS s FROM grid g LEFT JOIN sums s USING (f, c, bucket)),
totals AS (SELECT f, c, sum(s) AS t FROM filled GROUP BY f, c),
likelihood AS (SELECT f, c, bucket, ln((s + 1) / (t + 3000)) AS lp FROM filled JOIN totals USING (f, c)),
priors AS (SELECT t.f, t.c, ln((count(*) + 1) / (max(n.n) + 2)) AS lp FROM train t JOIN n_train n USING (f) GROUP BY t.f, t.c),
dots AS (
  SELECT r.rid, l.c, sum(rc.cnt * i.w * l.lp) AS dot
  FROM rows r JOIN row_counts rc USING (rid)
       JOIN idf i ON i.f = r.fold AND i.bucket = rc.bucket
       JOIN likelihood l ON l.f = r.fold AND l.bucket = rc.bucket
  GROUP BY r.rid, l.c),
scores AS (
  SELECT r.rid, p.c, p.lp + coalesce(d.dot, 0) AS score
  FROM rows r JOIN priors p ON p.f = r.fold LEFT JOIN dots d ON d.rid = r.rid AND d.c = p.c),
preds AS (
  SELECT rid, max(score) FILTER (WHERE c = 0) AS s0, max(score) FILTER (WHERE c = 1) AS s1 FROM scores GROUP BY rid)
SELECT r.polarity, r.id, r.fold, CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS prediction
FROM rows r JOIN preds USING (rid)
"""
