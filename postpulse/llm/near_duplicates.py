"""Near-duplicate documents by MinHash signatures in an LSH forest.

Texts become sets of hashed word shingles, and equal sets fold into one class.
A class's signature hangs in several trees, each sorted by other parts of the
signature. Classes under a common prefix form a region; a crowded region is
told apart by a longer prefix. Within a region, compact sketches link what looks
alike; members of a crowded region that are not linked by then meet in tasks of
bounded size. These provisional links only say whom to compare: every final link
rests on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.common import saved, whole_text
from postpulse.llm.components import connected_components
from postpulse.llm.exact_duplicates import elect

TREES, LEVELS = 16, 8
#: Prefix lengths of a region: a pair of similarity 0.8 shares one of length 3 in some tree in all but 1 of 90,000 cases.
DEPTHS = (3, 5, 8)
#: Members of a region before it is split, and shingles that one task compares at once.
REGION_SIZE, GROUP_SHINGLES = 500, 2_000_000
#: Members of a crowded region in each of the two parts that one task compares.
PART_SIZE = 2_000
#: Share of equal sketch bytes from which a pair is compared in full; 0.8 falls below it once in 200,000 pairs.
SKETCH_BAR = 0.64

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(5).integers(0, 1 << 31, TREES * LEVELS).astype(np.uint32)[:, None] * 2 + 1
_SHIFTS = np.random.default_rng(6).integers(0, 1 << 32, TREES * LEVELS).astype(np.uint32)[:, None]


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``width`` words, with A-Z lower-cased.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(width, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        runs = runs * _MIX + hashes[i:len(hashes) - width + 1 + i]
    runs = np.sort(_scramble(runs))
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values of a shingle set, ``LEVELS`` of them for each of ``TREES`` trees."""
    low, least = (hashes >> np.uint64(32)).astype(np.uint32), None
    for at in range(0, len(low), 4096):
        part = (_FACTORS * low[at:at + 4096] + _SHIFTS).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    return least.reshape(TREES, LEVELS)


def _branches(values: np.ndarray) -> np.ndarray:
    """For each tree, a 64-bit key of the signature's prefix at each of ``DEPTHS``."""
    key, keys = np.arange(1, TREES + 1, dtype=np.uint64), []
    for level in range(LEVELS):
        key = _scramble(key * _MIX + values[:, level] + np.uint64(1))
        if level + 1 in DEPTHS:
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def spread(size: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links (first, other) from the smallest of 0..size-1 to all that ``alike`` joins to it, directly or not.

    ``alike(x, others)`` says which of ``others`` belong with x. At most
    ``size - 1`` links come back, however many pairs are alike.
    """
    left, links = np.arange(size), []
    while len(left) > 1:
        first, left = int(left[0]), left[1:]
        reached = [first]
        while reached and len(left):
            x = reached.pop()
            near = alike(x, left)
            found = left[near].tolist()
            links += [(first, y) for y in found]
            reached += found
            left = left[~near]
    return links


def _by_sketch(members: pd.DataFrame) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = np.frombuffer(b"".join(members["sketch"]), np.uint8).reshape(len(members), -1)
    return lambda x, others: (sketches[others] == sketches[x]).mean(axis=1) >= SKETCH_BAR


def _by_set(percent: int) -> Callable[[pd.DataFrame], Callable[[int, np.ndarray], np.ndarray]]:
    def compare(members: pd.DataFrame) -> Callable[[int, np.ndarray], np.ndarray]:
        sets = [np.frombuffer(s, np.uint64) for s in members["set"]]
        sizes = np.array([len(s) for s in sets])

        def alike(x: int, others: np.ndarray) -> np.ndarray:
            joined = np.concatenate([sets[y] for y in others])
            at = np.minimum(np.searchsorted(sets[x], joined), sizes[x] - 1)
            shared = np.add.reduceat((sets[x][at] == joined).astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
            return 100 * shared >= percent * (sizes[x] + sizes[others] - shared)

        return alike

    return compare


def _new_links(
    members: pd.DataFrame, compare: Callable[[pd.DataFrame], Callable[[int, np.ndarray], np.ndarray]]
) -> list[tuple[int, int]]:
    """Links between members of different owners; those of one owner count as joined and are not compared."""
    owners, near = members["owner"].to_numpy(), compare(members)

    def alike(x: int, others: np.ndarray) -> np.ndarray:
        joined = owners[others] == owners[x]
        if not joined.all():
            joined[~joined] = near(x, others[~joined])
        return joined

    return [(x, y) for x, y in spread(len(members), alike) if owners[x] != owners[y]]


def _linked(
    rows: DataFrame, compare: Callable[[pd.DataFrame], Callable[[int, np.ndarray], np.ndarray]]
) -> DataFrame:
    """New links within each group of ``rows`` (id, group, owner, ...), as (a, b, region) with a the smallest id reached.

    A group fits into memory.
    """

    def tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(part: pd.DataFrame) -> pd.DataFrame:
            out, keys, ids = [], part["group"].to_numpy(), part["id"].to_numpy()
            ends = np.flatnonzero(np.concatenate([keys[1:] != keys[:-1], [True]])) + 1 if len(keys) else []
            start = 0
            for end in ends:
                if end - start > 1:
                    out += [(ids[start + x], ids[start + y], keys[start]) for x, y in _new_links(part.iloc[start:end], compare)]
                start = end
            return pd.DataFrame(out, columns=["a", "b", "region"], dtype="int64")

        held: list[pd.DataFrame] = []
        for batch in batches:
            if len(batch):
                last = batch["group"].iloc[-1]
                if batch["group"].iloc[0] == last and held and held[-1]["group"].iloc[-1] == last:
                    held.append(batch)
                    continue
                unfinished = batch["group"] == last
                yield found(pd.concat([*held, batch[~unfinished]]))
                held = [batch[unfinished]]
        if held:
            yield found(pd.concat(held))

    return rows.repartition("group").sortWithinPartitions("group", "id").mapInPandas(tasks, "a long, b long, region long")


def _between(members: DataFrame, bound: int) -> DataFrame:
    """``members`` (id, group, owner, weight) dealt into tasks, as (id, owner, group) with a group for each task.

    Any two members of a group meet in some task, except those of one owner
    heavier than ``bound``, whose parts need not meet each other. A task holds
    two parts of about ``bound``. So an owner with nearly the whole group costs
    in proportion to its size, and only what belongs to many owners is
    compared part by part.
    """
    held = members.groupBy("group", "owner").agg(F.sum("weight").alias("held"))
    held = held.withColumn("alone", F.col("held") > bound)
    held = saved(held.withColumn("pool", F.xxhash64("group", F.when(F.col("alone"), F.col("owner")))))
    pools = held.groupBy("group", "pool", "alone").agg(F.ceil(F.sum("held") / bound).alias("parts"))
    parts = pools.withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "group", "pool", "alone", F.xxhash64("pool", "at").alias("part"))
    others = parts.select("group", F.col("pool").alias("other_pool"), F.col("part").alias("other"))
    tasks = parts.join(others, "group").where(
        "part = other AND NOT alone OR part < other AND (pool != other_pool OR NOT alone)"
    ).select(F.xxhash64("part", "other").alias("task"), F.explode(F.array_distinct(F.array("part", "other"))).alias("part"))
    dealt = members.join(held.select("group", "owner", "pool"), ["group", "owner"]).join(
        pools.select("pool", "parts"), "pool")
    at = F.pmod(F.xxhash64("id"), F.col("parts"))
    return dealt.select("id", "owner", F.xxhash64("pool", at).alias("part")).join(tasks, "part").select(
        "id", "owner", F.col("task").alias("group"))


def _regions(classes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Regions (group, id) of bounded size, links (a, b, region) for those crowded at full depth, and all crowded ones.

    Members with one signature throughout a tree are linked to their smallest id, in
    parts of bounded size.
    """
    waiting, regions = classes.select("id", F.explode("branches").alias("branch")), []
    for depth in range(len(DEPTHS)):
        keyed = waiting.withColumn("region", F.col("branch")[depth])
        sizes = keyed.groupBy("region").agg(F.count("*").alias("members"), F.min("id").alias("first"))
        found = saved(keyed.join(sizes.where("members > 1"), "region"))
        regions.append(found.where(F.col("members") <= REGION_SIZE).select(F.col("region").alias("group"), "id"))
        waiting = found.where(F.col("members") > REGION_SIZE)
        if depth == 0:
            packed = waiting.select(F.col("region").alias("group"), "id")
        if depth + 1 < len(DEPTHS):
            waiting = waiting.select("id", "branch")
            if waiting.isEmpty():
                break
    together = regions[0]
    for more in regions[1:]:
        together = together.union(more)
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / REGION_SIZE)) if "members" in waiting.columns else None
    crowded = waiting.where("id > first").select(
        F.col("first").alias("a"), F.col("id").alias("b"), F.xxhash64("region", part).alias("region")
    ) if part is not None else waiting.sparkSession.createDataFrame([], "a long, b long, region long")
    return together, crowded, packed


def _with_sets(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """``members`` (id, group, owner) with the full shingle ``set`` of each id.

    The ids' hash slots, a table of bounded size, first rule out most other
    documents where they are read.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(1 << 18))
    slots = members.select(slot.alias("slot")).distinct()
    texts = docs.join(F.broadcast(slots), slot == F.col("slot"), "left_semi").join(members, "id")

    def tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t, width).tobytes() for t in batch["text"]]
            yield batch[["id", "group", "owner"]].assign(set=sets)

    return texts.select("id", "group", "owner", "text").mapInPandas(tasks, "id long, group long, owner long, set binary")


def find_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` per cent; ``component_id`` is
    the smallest id that links lead to, and that document is kept. Missing and
    empty texts, and rows without an id, are linked with nothing. Rows that
    repeat an id count as one document.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingles(text, width)
                if not len(found):
                    rows.append((0, None, None, None))
                    continue
                values = signature(found)
                name = hashlib.blake2b(found.tobytes(), digest_size=16).hexdigest()
                rows.append((len(found), name, _branches(values).tolist(), values.astype(np.uint8).tobytes()))
            out = pd.DataFrame(rows, columns=["n_shingles", "class", "branches", "sketch"])
            out.insert(0, "id", batch["id"].astype("Int64").to_numpy())
            yield out

    rows = saved(docs.mapInPandas(
        prints, "id long, n_shingles long, class string, branches array<array<long>>, sketch binary"))
    classed = elect(rows.where("class IS NOT NULL AND id IS NOT NULL").select("id", "class"), "class", "id", best=F.min)
    classed = saved(classed.select("id", F.col("elected").alias("first")).distinct())
    classes = rows.join(classed.where("id = first").select("id"), "id", "left_semi").where("class IS NOT NULL")

    regions, crowded, packed = _regions(classes)
    sketches, alone = classes.select("id", "sketch"), F.col("id").alias("owner")
    likely = saved(_linked(regions.select("id", "group", alone).join(sketches, "id"), _by_sketch).union(crowded))
    near = connected_components(likely)
    if not packed.isEmpty():
        apart = packed.join(near, "id", "left").select(
            "id", "group", F.coalesce("component", "id").alias("owner"), F.lit(1).alias("weight"))
        more = saved(_linked(_between(apart, PART_SIZE).join(sketches, "id"), _by_sketch))
        if not more.isEmpty():
            near = connected_components(near.toDF("a", "b").union(more.select("a", "b")))
    near = near.join(rows.select("id", "n_shingles"), "id")
    weights = near.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    near = saved(near.join(weights, "component"))
    large = near.where(F.col("weight") > GROUP_SHINGLES)
    by_region = likely.select(F.explode(F.array("a", "b")).alias("id"), F.col("region").alias("group")).distinct()
    members = saved(near.where(F.col("weight") <= GROUP_SHINGLES).select("id", F.col("component").alias("group")).union(
        by_region.join(large, "id", "left_semi")).withColumn("owner", F.col("id")))
    links = _linked(_with_sets(docs, members, width), _by_set(percent))

    if large.isEmpty():  # links within a whole component already lead to its smallest id
        joined = links.select("b", "a")
    else:  # regions of a large one have yet to be joined, and what they left apart to be compared
        joined = connected_components(links)
        apart = large.select("id", F.col("component").alias("group"), F.col("n_shingles").alias("weight")).join(
            joined, "id", "left").select("id", "group", F.coalesce("component", "id").alias("owner"), "weight")
        more = _linked(_with_sets(docs, saved(_between(apart, GROUP_SHINGLES // 2)), width), _by_set(percent))
        joined = connected_components(joined.toDF("a", "b").union(more.select("a", "b")))
    joined = joined.toDF("first", "component")
    found = classed.join(joined, "first", "left").select(
        "id", F.coalesce("component", "first").alias("component_id"))
    return rows.select("id", "n_shingles").join(found, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``find_near_duplicates`` does not keep, with their columns."""
    dropped = find_near_duplicates(docs, width, percent, id_col, text_col).where("NOT kept").select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
