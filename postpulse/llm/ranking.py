"""Exact BM25 ranking in whole numbers, by multiplying dense blocks.

The items that ask are cut into tiles with a vocabulary of their own. Every task
turns the documents that it reads into blocks of term impacts and multiplies
each tile's term weights with them. Weights and impacts are integers held as
doubles, and a product sums so few of them that it stays below 2^53, so every
score is exact and ties are real ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.common import saved, whole_text

#: Letters, digits and all bytes beyond ASCII belong to terms; only A-Z is lower-cased.
_FOLD = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)).lower()
_EXACT = 1 << 53
_IMPACT = 10**6
_DOCS, _WORDS = 1024, 1 << 20
_TOTALS = -1, -2


def terms_of(text: str) -> list[bytes]:
    """The terms of a text, in order and with repeats."""
    return text.encode("utf-8", "replace").translate(_FOLD).split()


class Blocks:
    """Term counts of documents over a vocabulary, some documents at a time."""

    def __init__(self, vocabulary: dict[bytes, int]) -> None:
        self.vocabulary = vocabulary

    def of(self, texts: pd.Series) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(rows, lengths, terms, documents, counts) of up to ``_DOCS`` texts, ordered by term and then document."""
        start, lengths, found, size = 0, [], [], 0
        for at, text in enumerate(texts, 1):
            words = terms_of(text)
            known = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
            known = known[known >= 0]
            found.append(known * _DOCS + len(lengths))
            lengths.append(len(words))
            size += len(words)
            if len(lengths) == _DOCS or size > _WORDS or at == len(texts):
                keys, counts = np.unique(np.concatenate(found), return_counts=True)
                yield slice(start, at), np.array(lengths), keys // _DOCS, keys % _DOCS, counts
                start, lengths, found, size = at, [], [], 0


class Tile:
    """Some items with the terms that they hold and the weights of these."""

    def __init__(self, first: int, items: list[np.ndarray], weights: np.ndarray) -> None:
        self.first = first
        self.terms = np.unique(np.concatenate(items))
        self.weights = np.zeros((len(items), len(self.terms)))
        for row, terms in enumerate(items):
            self.weights[row, np.searchsorted(self.terms, terms)] = weights[terms]
        self.width = max(1, _EXACT // (int(weights.max(initial=1)) * _IMPACT + 1))

    def scores(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n: int) -> np.ndarray:
        """Items by documents. ``terms`` is sorted; a document occurs once with each."""
        low = np.searchsorted(terms, self.terms)
        sizes = np.searchsorted(terms, self.terms, "right") - low
        rows = np.repeat(np.arange(len(self.terms)), sizes)
        entries = np.arange(len(rows)) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        block = np.zeros((len(self.terms), n))
        block[rows, documents[entries]] = impacts[entries]
        total = np.zeros((len(self.weights), n), np.int64)
        for at in range(0, len(self.terms), self.width):
            total += (self.weights[:, at:at + self.width] @ block[at:at + self.width]).astype(np.int64)
        return total


def _best(hits: np.ndarray, k: int) -> np.ndarray:
    """Of rows (item, score, id), each item's ``k`` highest scores; equal scores by ascending id."""
    hits = hits[np.lexsort((hits[:, 2], -hits[:, 1], hits[:, 0]))]
    return hits[np.arange(len(hits)) - np.searchsorted(hits[:, 0], hits[:, 0]) < k]


def _search(docs: DataFrame, rows: list, k: int, tile_items: int) -> DataFrame:
    """(item, score, id): each task's best documents for every item of ``rows`` (its number and text)."""
    context = docs.sparkSession.sparkContext
    words = [sorted(set(terms_of(" ".join(row["texts"])))) for row in rows]
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*words)))}
    shared = context.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks, holders, totals = Blocks(shared.value), np.zeros(len(shared.value), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for _, lengths, terms, _, _ in blocks.of(batch["text"]):
                holders += np.bincount(terms, minlength=len(holders))
                totals += np.count_nonzero(lengths), lengths.sum()
        held = np.flatnonzero(holders)
        yield pd.DataFrame({"term": np.append(held, _TOTALS), "n": np.append(holders[held], totals)})

    counts = dict(docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    n_docs, n_terms = (counts.pop(key, 0) for key in _TOTALS)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(i, 0) + 1)))
                        for i in range(len(vocabulary))], np.int64)
    asked = context.broadcast(([np.array([vocabulary[word] for word in each], np.int64) for each in words], weights))
    numbers = np.array([row["number"] for row in rows], np.int64)

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, weights = asked.value
        tiles = [Tile(at, items[at:at + tile_items], weights) for at in range(0, len(items), tile_items)]
        blocks, best, floor = Blocks(shared.value), np.zeros((0, 3), np.int64), np.ones(len(numbers), np.int64)
        for batch in batches:
            ids = batch["id"].to_numpy(np.int64)
            for part, lengths, terms, documents, tf in blocks.of(batch["text"]):
                norm = 10 + 90 * lengths * n_docs // max(n_terms, 1)
                impacts = 10**9 * tf // (1000 * tf + 8 * norm[documents])
                hits = [best]
                for tile in tiles:
                    scores = tile.scores(terms, documents, impacts, len(lengths))
                    of_tile = slice(tile.first, tile.first + len(scores))
                    item, document = np.nonzero(scores >= floor[of_tile, None])
                    hits.append(_best(np.column_stack([item + tile.first, scores[item, document], ids[part][document]]), k))
                best = _best(np.concatenate(hits), k)
                full = best[k - 1:][best[k - 1:, 0] == best[:max(len(best) - k + 1, 0), 0]]
                floor[full[:, 0]] = full[:, 1]
        yield pd.DataFrame({"item": numbers[best[:, 0]], "score": best[:, 1], "id": best[:, 2]})

    return docs.mapInPandas(rank, "item long, score long, id long")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", group_bytes: int = 4 << 20, tile_items: int = 32,
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: item, rank, id and score.

    A term of an item counts once; equal scores are ranked by ascending id. An
    item that stands in several rows asks with all their texts. Rows without an
    id, missing texts and texts without a term neither find nor are found;
    documents that repeat an id are ranked one by one. Items are searched for in
    groups of about ``group_bytes`` of text, each with a pass over the
    documents, so what a task holds does not grow with their number.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    asked = items.where(F.col(item_col).isNotNull()).groupBy(F.col(item_col).alias("asks")).agg(
        F.collect_list(whole_text(item_text_col)).alias("texts"))
    asked = saved(asked.withColumn("number", F.monotonically_increasing_id()))
    size = asked.agg(F.sum(F.octet_length(F.array_join("texts", " ")))).first()[0] or 0
    groups = size // group_bytes + 1
    found = None
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("asks"), F.lit(groups)) == group).select("number", "texts").collect()
        if rows or (found is None and group == groups - 1):
            part = _search(texts, rows, k, tile_items)
            found = part if found is None else found.union(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(asked.select("asks", "number")) if groups == 1 else asked.select("asks", "number"),
                       F.col("item") == F.col("number")).select(
        F.col("asks").alias(item_col), "rank", F.col("id").alias(id_col), "score")
