"""Allowing and blocking web addresses: rules first, gradient-boosted trees for the rest.

Rules name a host and the beginning of a path. The addresses they decide are the
labelled examples from which the trees learn lexical features: lengths, depth,
digits, entropy, parameters, and how common the host's suffix is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.common import saved
from postpulse.llm.exact_duplicates import lower_ascii

FEATURES = (
    "url_length", "host_length", "path_length", "depth", "host_labels", "digit_ratio", "entropy", "parameters",
    "hyphens", "secure", "suffix_length", "suffix_share",
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (text, verdict) that fits, as a struct (rule, verdict), or null.

    A rule ``net/en`` fits the host ``net`` and all its subdomains where the
    path starts with ``/en``.
    """
    options = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        options.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*options)


def _with_features(pages: DataFrame) -> DataFrame:
    """``pages`` (url, host, path) with the columns of ``FEATURES``; the suffix is the host's last label."""
    url, size = F.coalesce("url", F.lit("")), F.length(F.coalesce("url", F.lit(""))) + 1
    letters = F.filter(F.split(url, ""), lambda c: c != "")
    entropy = F.aggregate(
        F.array_distinct(letters), F.lit(0.0),
        lambda total, c: total - (size - 1 - F.length(F.replace(url, c))) / size * F.log2(
            (size - 1 - F.length(F.replace(url, c))) / size))
    pages = pages.withColumn("suffix", F.substring_index("host", ".", -1))
    shares = pages.groupBy("suffix").agg(F.count("*").alias("suffix_count"))
    count = F.regexp_count
    return pages.join(shares, "suffix").select(
        pages["*"], F.length(url).alias("url_length"), F.length("host").alias("host_length"),
        F.length("path").alias("path_length"), count("path", F.lit("/")).alias("depth"),
        count("host", F.lit(r"\.")).alias("host_labels"), (count(url, F.lit("[0-9]")) / size).alias("digit_ratio"),
        entropy.alias("entropy"), count(url, F.lit("[?&][^=&]+=")).alias("parameters"),
        count("host", F.lit("-")).alias("hyphens"), url.startswith("https:").cast("int").alias("secure"),
        F.length("suffix").alias("suffix_length"), F.log("suffix_count").alias("suffix_share"),
    )


def _fit_trees(labelled: DataFrame, rounds: int, depth: int, examples: int) -> GBTClassificationModel | float:
    """Trees that tell verdicts apart, or the one verdict there is; from at most ``examples`` rows."""
    sample = labelled.orderBy(F.xxhash64("url"), "url").limit(examples).repartition(4)
    seen = [r[0] for r in sample.select("label").distinct().collect()]
    if len(seen) < 2:
        return seen[0] if seen else 0.0
    return GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=3).fit(sample)


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
    rounds: int = 10, depth: int = 3, examples: int = 20_000,
) -> DataFrame:
    """One row per page: id, host, path, ``rule``, ``verdict`` (allow or block) and ``block_score``.

    A fitting rule decides; the trees, trained on at most ``examples`` pages
    that rules decide, judge the others: block from 0.5. With examples of one verdict
    only, that verdict holds; without any, pages are allowed. A missing
    address has an empty host and path and is judged like any other.
    """
    url = F.col(url_col).cast("string")
    parts = pages.select(F.col(id_col).alias("id"), url.alias("url")).select(
        "id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    rows = saved(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(_with_features(ruled)))
    label = (F.col("found.verdict") == "block").cast("double").alias("label")
    model = _fit_trees(rows.where("found IS NOT NULL").select("url", "features", label), rounds, depth, examples)
    if isinstance(model, float):
        scored = rows.withColumn("block_score", F.lit(model))
    else:
        scored = model.transform(rows).withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"), "block_score")
