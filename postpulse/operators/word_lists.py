"""Learning positive and negative word lists from labelled posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pearson's statistic with one degree of freedom exceeds this by chance in one of 1,000 terms.
SIGNIFICANT = 10.83
# White-space-separated words that are mentions, hashtags or links.
_TAG_OR_LINK = "(?<!\\S)(?:[@#]|\\S*?(?:http|www\\.))\\S*"
_TERM = "[\\p{L}0-9_+\\-]+"


def learn_word_lists(corpus: DataFrame, threshold: float = SIGNIFICANT) -> DataFrame:
    """Terms that stand in one class of the corpus clearly more often than in the other.

    A term counts once per row. ``chi_squared`` compares the rows with and
    without it between the classes; ``polarity`` is the class in which it is more frequent.
    """
    rows = corpus.where(F.col("polarity").isin(0, 4)).select((F.col("polarity") == 4).alias("positive"), "text")
    sizes = rows.agg(F.count_if("positive").alias("positive"), F.count_if(~F.col("positive")).alias("negative")).first()
    words = F.regexp_extract_all(F.lower(F.regexp_replace("text", _TAG_OR_LINK, "")), F.lit(_TERM), 0)
    counts = rows.select("positive", F.explode(F.array_distinct(words)).alias("term")).groupBy("term").agg(
        F.count_if("positive").alias("n_positive"), F.count_if(~F.col("positive")).alias("n_negative"))
    # Doubles, since the products outgrow 64 bits.
    n_pos, n_neg = F.lit(float(sizes.positive)), F.lit(float(sizes.negative))
    holding = F.col("n_positive") + F.col("n_negative")
    lead = F.col("n_positive") * n_neg - F.col("n_negative") * n_pos
    statistic = F.try_divide((n_pos + n_neg) * lead * lead, holding * (n_pos + n_neg - holding) * n_pos * n_neg)
    return counts.select(
        "term", F.when(lead > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("polarity"),
        "n_positive", "n_negative", statistic.alias("chi_squared"),
    ).where(F.col("chi_squared") >= threshold)
