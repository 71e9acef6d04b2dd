"""Exact top-k search by BM25 with block-max pruning.

Every task indexes the documents that it reads, shard by shard. A shard's
postings are cut into blocks of documents, and each term knows its largest
contribution to each block. A query visits the most promising blocks first and
skips all whose bound lies below its k-th best score so far. Document
frequencies and lengths come from the whole corpus, so the shards' scores are
comparable and the merged result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.common import WORD_PATTERN, saved, whole_text

K1, B = 1.2, 0.75
_SLOTS = 1 << 22


def term_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the text's distinct words (A-Z lower-cased) and how often each occurs."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.sort(pd.util.hash_array(np.array(words, dtype=object), categorize=False).view(np.int64))
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes[first], np.diff(np.append(first, len(hashes)))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Shard:
    """An inverted index of some documents, with block maxima."""

    def __init__(self, ids: list[int], bags: list[tuple[np.ndarray, np.ndarray]], mean_length: float,
                 block: int = 64) -> None:
        # Documents that share their most frequent word stand together, which lowers the blocks' bounds.
        order = sorted(range(len(ids)), key=lambda i: (int(bags[i][0][bags[i][1].argmax()]) if len(bags[i][0]) else 0))
        self.ids, bags, self.block = np.array(ids)[order], [bags[i] for i in order], block
        terms = np.concatenate([t for t, _ in bags])
        counts = np.concatenate([n for _, n in bags])
        documents = np.repeat(np.arange(len(bags)), [len(t) for t, _ in bags])
        lengths = np.array([n.sum() for _, n in bags])[documents]
        weight = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / mean_length))
        by_term = np.argsort(terms, kind="stable")
        terms, self.documents, self.weight = terms[by_term], documents[by_term], weight[by_term]
        blocks = self.documents // block
        new_term = np.concatenate([[True], terms[1:] != terms[:-1]]) if len(terms) else np.zeros(0, bool)
        new_part = new_term.copy()
        new_part[1:] |= blocks[1:] != blocks[:-1]
        #: One part per term and block: where its postings start, how many there are, and their largest weight.
        self.part = np.flatnonzero(new_part)
        self.part_size = np.diff(np.append(self.part, len(terms)))
        self.part_block = blocks[self.part]
        self.part_most = np.maximum.reduceat(self.weight, self.part) if len(terms) else self.weight
        self.terms = terms[new_term]
        self.term = np.flatnonzero(new_term[self.part])
        self.term_parts = np.diff(np.append(self.term, len(self.part)))

    def best(self, terms: np.ndarray, rarity: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores that can be among the best ``k``, given ``k`` documents elsewhere score ``floor`` or more."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(0, len(self.terms) - 1))
        known = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        at, rarity = at[known], rarity[known]
        parts = _ranges(self.term[at], self.term_parts[at])
        rarity = np.repeat(rarity, self.term_parts[at])
        blocks = self.part_block[parts]
        bounds = np.bincount(blocks, self.part_most[parts] * rarity, -(-len(self.ids) // self.block))
        scores = np.zeros(len(self.ids))
        order, step, start = np.argsort(-bounds), 4, 0
        while start < len(order) and bounds[order[start]] > 0 and bounds[order[start]] * (1 + 1e-9) >= floor:
            visit = np.zeros(len(bounds), bool)
            visit[order[start:start + step]] = True
            now = visit[blocks]
            chosen, sizes = parts[now], self.part_size[parts[now]]
            postings = _ranges(self.part[chosen], sizes)
            scores += np.bincount(self.documents[postings], self.weight[postings] * np.repeat(rarity[now], sizes),
                                  len(scores))
            if len(scores) > k:
                floor = max(floor, np.partition(scores, -k)[-k])
            start, step = start + step, step * 2
        found = np.flatnonzero((scores > 0) & (scores * (1 + 1e-9) >= floor))
        return self.ids[found], scores[found]


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores.round(9)))[:k]
    return ids[order], scores[order]


def _weighed_queries(texts: DataFrame, queries: DataFrame, total: int) -> DataFrame:
    """(id, terms, rarity) per query, the rarity from document frequencies over all ``texts``."""

    @F.pandas_udf("array<long>")
    def distinct(batch: pd.Series) -> pd.Series:
        return pd.Series([term_counts(t)[0] for t in batch], dtype=object)

    asked = saved(queries.select("id", F.explode(distinct("text")).alias("term")))
    slots = asked.select(F.pmod("term", F.lit(_SLOTS)).cast("int").alias("slot")).distinct()
    bitmap = np.zeros(_SLOTS, bool)
    bitmap[slots.toPandas()["slot"].to_numpy()] = True
    wanted = texts.sparkSession.sparkContext.broadcast(np.packbits(bitmap))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted_slots = np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            for at in range(0, len(batch), 4000):
                terms = np.concatenate([term_counts(t)[0] for t in batch["text"].iloc[at:at + 4000]])
                terms = np.sort(terms[wanted_slots[terms % _SLOTS]])
                first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else []
                yield pd.DataFrame({"term": terms[first], "n": np.diff(np.append(first, len(terms)))}, dtype="int64")

    frequency = texts.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    rarity = F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5))
    pairs = asked.join(frequency, "term").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("term", rarity))))
    return pairs.toDF("id", "pairs").select("id", F.col("pairs.term").alias("terms"), F.col("pairs.col2").alias("rarity"))


def search_top(
    docs: DataFrame, is_query: Column, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    block_terms: int = 1 << 22, shard: int = 8192,
) -> DataFrame:
    """The best ``k`` documents for each query: query_id, rank, id and score.

    The documents for which ``is_query`` holds are the queries, by their whole
    texts; each distinct word counts once. Every document is searched, the
    query itself included. Equal scores are ranked by id. Missing and empty
    texts neither find nor are found, and rows without an id are left out; rows
    that repeat an id are ranked one by one. Queries are sent to the tasks in
    blocks of about ``block_terms`` words in all. One block's results are stored
    before the next is fetched, which bounds what the driver and a task hold.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"), is_query.alias("asks"))
    words = F.regexp_count("text", F.lit(WORD_PATTERN))
    total, mean_length = texts.agg(F.count("*"), F.avg(words)).first()
    queries = saved(_weighed_queries(texts, texts.where("asks").dropDuplicates(["id"]), total or 0).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.lit(1 << 20))))
    blocks = -(-(queries.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms)
    results = [
        _search_block(texts, queries.where((F.col("part") * blocks / (1 << 20)).cast("int") == i), k, mean_length, shard)
        for i in range(blocks)
    ]
    if not results:
        return texts.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double").toDF(
            "query_id", "rank", id_col, "score")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    best = Window.partitionBy("query_id").orderBy(F.round("score", 9).desc(), "id")
    each = found.select("query_id", F.explode(F.arrays_zip("id", "score")).alias("hit")).select("query_id", "hit.*")
    return each.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")


def _search_block(texts: DataFrame, queries: DataFrame, k: int, mean_length: float, shard: int) -> DataFrame:
    """(query_id, ids, scores): each task's best ``k`` for every query of a block."""
    @F.pandas_udf("binary")
    def packed(arrays: pd.Series) -> pd.Series:
        return arrays.map(lambda values: np.asarray(values).tobytes())

    rows = queries.select("id", packed("terms").alias("terms"), packed("rarity").alias("rarity")).toPandas()
    asked = texts.sparkSession.sparkContext.broadcast(rows.to_numpy().tolist())
    del rows

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nothing = np.zeros(0, np.int64), np.zeros(0)
        queries = [(q, np.frombuffer(terms, np.int64), np.frombuffer(rarity)) for q, terms, rarity in asked.value]
        best = {q: nothing for q, *_ in queries}
        for batch in batches:
            for at in range(0, len(batch), shard):
                part = batch.iloc[at:at + shard]
                index = Shard(part["id"].tolist(), [term_counts(t) for t in part["text"]], mean_length)
                for q, terms, rarity in queries:
                    ids, scores = best[q]
                    more = index.best(terms, rarity, k, scores[-1] if len(scores) == k else 0.0)
                    best[q] = _top(np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]]), k)
        hits = [(q, ids, scores) for q, (ids, scores) in best.items() if len(ids)]
        for at in range(0, len(hits), 4096):
            yield pd.DataFrame(hits[at:at + 4096], columns=["query_id", "id", "score"])

    found = saved(texts.select("id", "text").mapInPandas(search, "query_id long, id array<long>, score array<double>"))
    asked.destroy()
    return found
