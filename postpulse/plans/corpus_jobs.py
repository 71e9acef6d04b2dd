"""Jobs over the labelled training corpus: parsing, cleaning, splitting, features.

Each job takes a Spark session and the folder holding the tables and returns
a DataFrame; nothing is collected except small word lists and scalars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.functions.hashing import with_bucket_counts
from postpulse.functions.stemming import stem_tokens
from postpulse.models.pipelines import NUM_FEATURES
from postpulse.operators import filters, sampling
from postpulse.plans.common import stopword_list, table
from postpulse.sources.corpus import parse_corpus_lines


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "corpus")


def _text_job(spark: SparkSession, folder: str, fn) -> DataFrame:
    return _corpus(spark, folder).select("polarity", "id", fn(F.col("text")).alias("out"))


def tokenize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case ASCII word tokens of each corpus row."""
    return _corpus(spark, folder).select("polarity", "id", tx.ascii_tokens("text").alias("tokens"))


def strip_mentions_hashtags_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus text without @- and #-words."""
    return _text_job(spark, folder, tx.strip_mentions_hashtags)


def mask_urls_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus text with link words replaced by ``URL``."""
    return _text_job(spark, folder, tx.mask_urls)


def strip_punctuation_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus text without full stops, commas and semicolons."""
    return _text_job(spark, folder, tx.strip_punctuation)


def expand_negation_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus text with ``'t`` expanded to `` not``."""
    return _text_job(spark, folder, tx.expand_negation)


def clean_training_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus text through the training cleaner."""
    return _text_job(spark, folder, tx.clean_training_text)


def clean_training_corpus_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus text through the training cleaner in its literal form (older link quirk kept)."""
    return _text_job(spark, folder, lambda c: tx.clean_training_text(c, literal=True))


def remove_stopwords_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus tokens without stop words, order and repeats kept."""
    stop = stopword_list(spark, folder)
    return _corpus(spark, folder).select("polarity", "id", tx.drop_words(tx.ascii_tokens("text"), stop).alias("tokens"))


def corpus_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows with ``terms``: tokens without stop words."""
    stop = stopword_list(spark, folder)
    return _corpus(spark, folder).withColumn("terms", tx.drop_words(tx.ascii_tokens("text"), stop))


def word_pairs_corpus(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Space-joined runs of ``n`` consecutive terms of each corpus row."""
    return corpus_terms(spark, folder).select("polarity", "id", tx.ngrams(F.col("terms"), n).alias("grams"))


def stem_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Porter stems of each corpus row's terms."""
    return corpus_terms(spark, folder).select("polarity", "id", stem_tokens(F.col("terms")).alias("stems"))


def filter_min_length_corpus(spark: SparkSession, folder: str, min_chars: int = 2) -> DataFrame:
    """Corpus rows whose text has at least ``min_chars`` characters."""
    return filters.filter_min_length(_corpus(spark, folder), "text", min_chars)


def project_labeled_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, label, text)`` for negative (0) and positive (4) rows."""
    return filters.project_labeled(_corpus(spark, folder), (0, 4))


def split_corpus(spark: SparkSession, folder: str, train: float = 0.7, seed: int = 1234) -> DataFrame:
    """Each corpus row with its side of a 70/30 split by id."""
    return sampling.train_test_split(_corpus(spark, folder), train, seed).select("polarity", "id", "text", "side")


def sample_corpus(spark: SparkSession, folder: str, n: int = 40_000, seed: int = 34245) -> DataFrame:
    """Exactly ``n`` corpus rows drawn with replacement."""
    corpus = _corpus(spark, folder).select("polarity", "id", "date", "query", "user_name", "text")
    return sampling.sample_exact(corpus, n, seed)


def corpus_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, ids, share, majority flag and conflicting ids per polarity."""
    pairs = _corpus(spark, folder).groupBy("id", "polarity").agg(F.count(F.lit(1)).alias("_n"))
    classes = F.count(F.lit(1)).over(Window.partitionBy("id"))
    counts = pairs.withColumn("_classes", classes).groupBy("polarity").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_ids"), F.count_if(F.col("_classes") > 1).alias("n_conflicting")
    )
    every = Window.partitionBy(F.lit(1))
    return (
        counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(every))
        .withColumn("is_majority", F.col("n_rows") == F.max("n_rows").over(every))
        .select("polarity", "n_rows", "n_ids", "share", "is_majority", "n_conflicting")
    )


def read_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed corpus rows parsed from the raw CSV lines."""
    lines = table(spark, folder, "corpus_lines")
    return parse_corpus_lines(lines).select("file_name", "line_no", "polarity", "id", "date", "query", "user_name", "text")


def hashed_term_counts(spark: SparkSession, folder: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Per corpus row and non-empty bucket, the count of its terms hashed there.

    Buckets follow ``HashingTF`` exactly. Counting happens inside each row,
    so the job is a single map stage with no shuffle.
    """
    rows = corpus_terms(spark, folder)
    counted = with_bucket_counts(rows, F.col("terms"), num_features).select("polarity", "id", F.inline("buckets"))
    return counted.select("polarity", "id", "bucket", "count")


def tf_idf_weights(spark: SparkSession, folder: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Hashed term counts weighted by ``ln((N + 1) / (df + 1))``.

    Document frequencies are one row per bucket (at most ``num_features``),
    so they are broadcast to the counting stage.
    """
    rows = corpus_terms(spark, folder)
    n_rows = _corpus(spark, folder).count()
    counted = with_bucket_counts(rows, F.col("terms"), num_features).select("polarity", "id", F.inline("buckets"))
    doc_freq = counted.groupBy("bucket").agg(F.count(F.lit(1)).alias("_df"))
    weight = F.col("count") * F.log((F.lit(n_rows) + 1) / (F.col("_df") + 1))
    return counted.join(F.broadcast(doc_freq), "bucket").select("polarity", "id", "bucket", weight.alias("weight"))


def top_terms_vocabulary(rows: DataFrame, terms_col: str, size: int) -> DataFrame:
    """``(term, index)`` for the ``size`` most frequent terms, ties by term.

    Counting is a partial-then-final aggregate; the top ``size`` are kept per
    task before the merge, so only ``size`` rows are numbered in one place.
    """
    counts = rows.select(F.explode(terms_col).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), F.col("term").asc()).limit(size)
    order = Window.orderBy(F.col("_n").desc(), F.col("term").asc())
    return top.select("term", (F.row_number().over(order) - 1).cast("int").alias("index"))


def vocabulary_counts(spark: SparkSession, folder: str, vocab_size: int = NUM_FEATURES) -> DataFrame:
    """Per corpus row and vocabulary term present in it, the term's count."""
    rows = corpus_terms(spark, folder)
    vocab = top_terms_vocabulary(rows, "terms", vocab_size)
    # Counted inside the row, so that its tokens are not copied onto each of its terms.
    counted = F.transform(F.array_distinct("terms"), lambda term: F.struct(
        term.alias("term"), F.size(F.filter("terms", lambda t: t == term)).cast("double").alias("count")))
    found = rows.select("polarity", "id", F.inline(counted))
    return found.join(F.broadcast(vocab), "term").select("polarity", "id", "term", "index", "count")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; the tests compare each job with its statement. Lower-casing
# follows Unicode's full mapping, where capital I with dot above becomes i
# followed by a combining dot (U+0307), as in Spark and Python.

CORPUS_TOKENS_SQL = r"""
SELECT polarity, id, regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[A-Za-z0-9_]+') AS tokens
FROM corpus
"""

WITHOUT_MENTIONS_HASHTAGS_SQL = r"""
SELECT polarity, id,
       array_to_string(list_filter(string_split(text, ' '),
                                   lambda w: NOT (starts_with(w, '@') OR starts_with(w, '#'))), ' ') AS out
FROM corpus
"""

MASKED_URLS_SQL = r"""
SELECT polarity, id,
       array_to_string(list_transform(string_split(text, ' '),
                       lambda w: CASE WHEN contains(w, 'http') OR contains(w, 'www.') THEN 'URL' ELSE w END), ' ') AS out
FROM corpus
"""

WITHOUT_PUNCTUATION_SQL = r"""
SELECT polarity, id, translate(text, '.,;', '') AS out FROM corpus
"""

EXPANDED_NEGATION_SQL = r"""
SELECT polarity, id, replace(text, '''t', ' not') AS out FROM corpus
"""

TRAINING_CLEANED_SQL = r"""
SELECT polarity, id,
       array_to_string(list_filter(list_transform(string_split(text, ' '), lambda w:            CASE WHEN contains(w, 'http') OR contains(w, 'www.') THEN 'URL'
                WHEN starts_with(w, '@') OR starts_with(w, '#') THEN NULL
                ELSE replace(translate(w, '.,;', ''), '''t', ' not') END), lambda x: x IS NOT NULL), ' ') AS out
FROM corpus
"""

TRAINING_CLEANED_LITERAL_SQL = r"""
SELECT polarity, id,
       array_to_string(list_filter(list_transform(string_split(text, ' '), lambda w:            CASE WHEN NOT (starts_with(w, '@') OR starts_with(w, '#')) THEN replace(translate(w, '.,;', ''), '''t', ' not')
                WHEN contains(w, 'http') OR contains(w, 'www.') THEN 'URL'
                ELSE NULL END), lambda x: x IS NOT NULL), ' ') AS out
FROM corpus
"""

CORPUS_TERMS_SQL = r"""
WITH sw AS (SELECT list(lower(word)) AS words FROM stopwords)
SELECT polarity, id,
       list_filter(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[A-Za-z0-9_]+'), lambda t: NOT list_contains(sw.words, t)) AS tokens
FROM corpus, sw
"""

WORD_PAIRS_SQL = r"""
WITH sw AS (SELECT list(lower(word)) AS words FROM stopwords),
terms AS (
  SELECT polarity, id,
         list_filter(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[A-Za-z0-9_]+'), lambda t: NOT list_contains(sw.words, t)) AS t
  FROM corpus, sw)
SELECT polarity, id, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) AS grams
FROM terms
"""

MIN_LENGTH_ROWS_SQL = r"""
SELECT polarity, id, date, query, user_name, text FROM corpus WHERE length(text) >= 2
"""

LABELED_PROJECTION_SQL = r"""
SELECT id, CASE polarity WHEN 0 THEN 0.0 ELSE 1.0 END AS label, text
FROM corpus WHERE polarity IN (0, 4)
"""

ID_SPLIT_SQL = r"""
SELECT polarity, id, text,
       CASE WHEN ('0x' || substr(md5('1234:' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT % 10000 < 7000
            THEN 'train' ELSE 'test' END AS side
FROM corpus
"""

CLASS_BALANCE_SQL = r"""
WITH id_pol AS (SELECT DISTINCT id, polarity FROM corpus),
conflicted AS (SELECT id FROM id_pol GROUP BY id HAVING count(*) > 1),
per_pol AS (
  SELECT p.polarity, count(*) AS n_ids, count(c.id) AS n_conflicting
  FROM id_pol p LEFT JOIN conflicted c USING (id) GROUP BY p.polarity),
rows AS (SELECT polarity, count(*) AS n_rows FROM corpus GROUP BY polarity)
SELECT r.polarity, r.n_rows, p.n_ids,
       r.n_rows / sum(r.n_rows) OVER () AS share,
       r.n_rows = max(r.n_rows) OVER () AS is_majority,
       p.n_conflicting
FROM rows r JOIN per_pol p USING (polarity)
"""

# A CSV field: double-quoted with "" for a quote, or unquoted without commas.
CORPUS_LINES_SQL = r"""
WITH m AS (
  SELECT file_name, line_no,
         regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)$',
                        ['f1', 'f2', 'f3', 'f4', 'f5', 'f6']) AS f
  FROM corpus_lines),
u AS (
  SELECT file_name, line_no,
         list_transform([f.f1, f.f2, f.f3, f.f4, f.f5, f.f6],
             lambda v: CASE WHEN starts_with(v, '"') THEN replace(v[2:-2], '""', '"') ELSE v END) AS v,
         f.f1 <> '' OR f.f2 <> '' AS matched
  FROM m)
SELECT file_name, line_no, TRY_CAST(v[1] AS INTEGER) AS polarity, TRY_CAST(v[2] AS BIGINT) AS id,
       v[3] AS date, v[4] AS query, v[5] AS user_name, v[6] AS text
FROM u
WHERE matched AND TRY_CAST(v[1] AS INTEGER) IS NOT NULL AND TRY_CAST(v[2] AS BIGINT) IS NOT NULL AND v[6] <> ''
"""

VOCABULARY_COUNTS_SQL = r"""
WITH sw AS (SELECT list(lower(word)) AS words FROM stopwords),
rows AS (
  SELECT row_number() OVER () AS rid, polarity, id,
         list_filter(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[A-Za-z0-9_]+'), lambda t: NOT list_contains(sw.words, t)) AS terms
  FROM corpus, sw),
occ AS (SELECT rid, polarity, id, unnest(terms) AS term FROM rows),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY n DESC, term) - 1 AS INTEGER) AS index
  FROM (SELECT term, count(*) AS n FROM occ GROUP BY term)
  QUALIFY row_number() OVER (ORDER BY n DESC, term) <= 3000)
SELECT polarity, id, term, index, CAST(count(*) AS DOUBLE) AS count
FROM occ JOIN vocab USING (term)
GROUP BY rid, polarity, id, term, index
"""

# The HashingTF bucket of each term in a CTE named ``vocab(term)``: MurmurHash3
# (x86, 32-bit, seed 42) over the term's bytes, read as a signed integer,
# non-negative modulo 3,000. Terms are ASCII word runs, so a byte is ascii().
# Arithmetic is on UBIGINT masked to 32 bits (4294967295); the constants are
# the hash's published multipliers and offsets in decimal: c1 = 3432918353,
# c2 = 461845907, n = 3864292196, f1 = 2246822507, f2 = 3266489909.
_MIX_K = (
    "((((((k * 3432918353::UBIGINT) & 4294967295::UBIGINT) << 15) | "
    "(((k * 3432918353::UBIGINT) & 4294967295::UBIGINT) >> 17)) & 4294967295::UBIGINT) "
    "* 461845907::UBIGINT) & 4294967295::UBIGINT"
)
TERM_BUCKET_CTES = r"""
term_bytes AS (
  SELECT term, length(term) AS n, list_transform(string_split(term, ''), lambda c: ascii(c)::UBIGINT) AS b FROM vocab),
term_blocks AS (
  SELECT term, n,
         list_reduce(list_transform(range(0, n // 4),
                                    lambda i: b[4 * i + 1] | (b[4 * i + 2] << 8) | (b[4 * i + 3] << 16) | (b[4 * i + 4] << 24)),
                     lambda h, k: ((((xor(h, """ + _MIX_K + r""") << 13) | (xor(h, """ + _MIX_K + r""") >> 19))
                                     & 4294967295::UBIGINT) * 5::UBIGINT + 3864292196::UBIGINT) & 4294967295::UBIGINT,
                     42::UBIGINT) AS h,
         list_reduce(list_transform(range(0, n % 4), lambda j: b[4 * (n // 4) + j + 1] << (8 * j)),
                     lambda a, x: a | x, 0::UBIGINT) AS k
  FROM term_bytes),
term_tail AS (
  SELECT term, n, CASE WHEN n % 4 > 0 THEN xor(h, """ + _MIX_K + r""") ELSE h END AS h FROM term_blocks),
term_fin1 AS (SELECT term, xor(xor(h, n::UBIGINT), xor(h, n::UBIGINT) >> 16) AS h FROM term_tail),
term_fin2 AS (SELECT term, (h * 2246822507::UBIGINT) & 4294967295::UBIGINT AS h FROM term_fin1),
term_fin3 AS (SELECT term, xor(h, h >> 13) AS h FROM term_fin2),
term_fin4 AS (SELECT term, (h * 3266489909::UBIGINT) & 4294967295::UBIGINT AS h FROM term_fin3),
term_fin5 AS (SELECT term, xor(h, h >> 16) AS h FROM term_fin4),
term_bucket AS (
  SELECT term,
         CAST(((CAST(h AS BIGINT) - CASE WHEN h >= 2147483648 THEN 4294967296 ELSE 0 END) % 3000 + 3000) % 3000 AS INTEGER)
           AS bucket
  FROM term_fin5)
"""

_CORPUS_OCCURRENCES = r"""
sw AS (SELECT list(lower(word)) AS words FROM stopwords),
rows AS (
  SELECT row_number() OVER () AS rid, polarity, id,
         list_filter(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[A-Za-z0-9_]+'),
                     lambda t: NOT list_contains(sw.words, t)) AS terms
  FROM corpus, sw),
occ AS (SELECT rid, polarity, id, unnest(terms) AS term FROM rows),
vocab AS (SELECT DISTINCT term FROM occ),
""" + TERM_BUCKET_CTES + r""",
counts AS (
  SELECT rid, polarity, id, bucket, CAST(count(*) AS DOUBLE) AS count
  FROM occ JOIN term_bucket USING (term) GROUP BY rid, polarity, id, bucket)
"""

HASHED_COUNTS_SQL = r"""
WITH """ + _CORPUS_OCCURRENCES + r"""
SELECT polarity, id, bucket, count FROM counts
"""

TF_IDF_WEIGHTS_SQL = r"""
WITH """ + _CORPUS_OCCURRENCES + r""",
doc_freq AS (SELECT bucket, count(*) AS df FROM counts GROUP BY bucket),
total AS (SELECT count(*) AS n FROM corpus)
SELECT polarity, id, bucket, count * ln((total.n + 1) / (df + 1)) AS weight
FROM counts JOIN doc_freq USING (bucket), total
"""
