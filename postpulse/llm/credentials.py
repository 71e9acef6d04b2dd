"""Secrets in texts, told apart by how many owners a credential has.

Patterns find candidates together with their positions. The value of each is
hashed and counted over the whole corpus: one that turns up under many owners is
a copied example, one that stays with a single owner looks live. Everything runs
as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.common import saved, whole_text

#: Kinds in the order of a listing: name, pattern, group that holds the value, shortest value.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    ("opaque", r"[A-Za-z0-9_-]{20,}", 0, 20),
)
#: Kinds that count whoever owns them; the last kind needs the ownership count to tell a credential from a name.
CERTAIN = ("assign", "access", "hex")


def _candidates(text: Column, pattern: str, group: int, shortest: int) -> Column:
    """Every match as (gap, size, value): characters since the match before, its length, and its value if long enough.

    Splitting at a pattern yields the text between its matches, which gives
    their positions. Matches that are too short stay in, because later
    positions count from them.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    found = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value")),
        lambda x: F.struct(
            F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("size"),
            F.when(F.length(x["value"]) >= shortest, x["value"]).alias("value"),
        ),
    )
    return F.when(F.rlike(text, F.lit(pattern)), found)


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
    repository_cols: tuple[str, ...] = ("source", "lang"), widespread: int = 3,
) -> DataFrame:
    """One row per document: id and ``secrets``, an array of (start, order, end, kind, owners, repositories, live).

    Positions count code points, with the end exclusive. ``owners`` and
    ``repositories`` say under how many of them the value occurs in the
    corpus; below ``widespread`` owners it is ``live``. Opaque strings with
    digits and letters of both cases are listed only if one owner has them.
    Missing texts are empty, a missing owner counts as one owner, and rows
    that repeat an id are listed one by one.
    """
    text = whole_text(text_col)
    owner, *parts = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (owner_col, *repository_cols))
    found = saved(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.xxhash64(owner).alias("owner"),
        F.xxhash64(*parts).alias("repository"),
        F.array(*[_candidates(text, pattern, group, least) for _, pattern, group, least in KINDS]).alias("kinds"),
    ))
    each = found.select("row", "owner", "repository", F.posexplode("kinds").alias("order", "matches")).select(
        "row", "owner", "repository", "order", F.posexplode("matches").alias("at", "match")).where("match.size > 0")
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(Window.partitionBy("row", "order").orderBy("at"))
    mixed = F.rlike("match.value", F.lit("[0-9]")) & F.rlike("match.value", F.lit("[A-Z]")) & F.rlike(
        "match.value", F.lit("[a-z]"))
    spans = saved(each.withColumn("end", end).where(F.col("match.value").isNotNull()).where(
        (F.col("order") < len(CERTAIN)) | mixed
    ).select("row", "owner", "repository", "order", (F.col("end") - F.col("match.size")).alias("start"), "end",
             F.xxhash64("match.value").alias("value")))

    places = spans.groupBy("value", "owner", "repository").agg(F.count("*").alias("n"))
    holders = places.groupBy("value", "owner").agg(F.count("*").alias("repositories")).groupBy("value").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    names = F.array(*[F.lit(name) for name, *_ in KINDS])
    listed = spans.join(holders, "value").where((F.col("order") < len(CERTAIN)) | (F.col("owners") == 1)).select(
        "row", F.struct("start", "order", "end", names[F.col("order")].alias("kind"), "owners", "repositories",
                        (F.col("owners") < widespread).alias("live")).alias("secret"))
    by_row = listed.groupBy("row").agg(F.array_sort(F.collect_list("secret")).alias("secrets"))
    none = F.array().cast(by_row.schema["secrets"].dataType)
    return found.select("row", "id").join(by_row, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("secrets", none).alias("secrets"))
