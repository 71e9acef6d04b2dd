"""The corpus operators applied to whole tables, each as a function of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (
    alignment, credentials, exact_duplicates, mixing, near_duplicates, packing, private_data, quality, ranking, search,
    toxicity, url_filter,
)
from postpulse.llm.common import is_held_out
from postpulse.sources.tables import read_table


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = is_held_out("doc_id", folds=5, held=0)
    model = quality.fit_quality(docs, labels, train=~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_duplicates.mark_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


#: The same in SQL.
EXACT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix with weighted sources."""
    plan = mixing.plan_copies(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of near-duplicates it belongs to, by four-word shingles."""
    return near_duplicates.find_near_duplicates(read_table(spark, folder, "documents"), width=4)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = is_held_out("doc_id", folds=3, held=1)
    model = toxicity.fit_toxicity(docs, labels, train=~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def _span_digest(df: DataFrame, spans: str, kinds: tuple[str, ...], *more: Column) -> DataFrame:
    """Counts by kind, all spans as text, a digest of the spans of ``kinds``, and ``more`` columns."""
    def listing(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*names: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*names))

    certain = of(*kinds)
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return df.select("doc_id", *counts, F.sha2(listing(certain), 256).alias("base_sha256"),
                     listing(F.col(spans)).alias("spans"), *more)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, and how widespread each is.

    ``ownership`` lists owners:repositories:live for each of ``spans``, in their order.
    """
    found = credentials.find_secrets(read_table(spark, folder, "documents"))
    ownership = F.array_join(F.transform("secrets", lambda s: F.concat_ws(
        ":", s["owners"].cast("string"), s["repositories"].cast("string"), s["live"].cast("string"))), ",")
    return _span_digest(found, "secrets", credentials.CERTAIN, ownership.alias("ownership"))


#: Hosts and path beginnings that are blocked or allowed whatever their address looks like.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or words that give it away."""
    found = private_data.find_private_data(read_table(spark, folder, "documents"))
    return _span_digest(found, "spans", private_data.PATTERN_KINDS)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to every twentieth one, which is searched for by its whole text."""
    return search.search_top(read_table(spark, folder, "documents"), is_query=F.col("doc_id") % 20 == 0)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


#: The same in SQL.
RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM documents
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
    FROM benchmark
), lengths AS (
    SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id
), totals AS (
    SELECT count(*) AS n_docs, CAST(sum(n) AS BIGINT) AS n_terms FROM lengths
), found AS (
    SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM asked) GROUP BY ALL
), weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * any_value(n_docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM found, totals GROUP BY term
), scores AS (
    SELECT item_id, doc_id,
        CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * n_docs) // n_terms)))) AS BIGINT) AS score
    FROM asked JOIN found USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return alignment.align_tokenizers(read_table(spark, folder, "documents"))
