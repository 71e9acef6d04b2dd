"""How the tokens of two tokenizers lie over each other, and which of them usually meet.

Both tokenizers cut the same bytes. The tokens of many texts are laid out on one
line and sorted by where they start; a group ends where the next token starts at
the furthest end so far. In a group, every stretch between two neighbouring cuts
lies in one token of each side, which links the two. Token pairs are then counted
by the documents that link them: pairs that are frequent reach the tasks in a
broadcast of bounded size, the rest meet their counts in a shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.common import saved, whole_text
from postpulse.llm.packing import WORDS
from postpulse.session import new_work_dir

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_SCHEMA = "document long, " + "".join(f"{name} long, " for name in _COUNTS) + (
    "groups string, pairs array<long>, times array<long>")
_BATCH_CHARS = 1 << 20
#: At most so many pairs are frequent enough to be broadcast.
_FREQUENT = 1 << 17


class Vocabulary:
    """The bytes of every token, and its id as text with each mark that can follow it in a listing of groups."""

    def __init__(self, tokens: list[bytes], after: str) -> None:
        self.tokens = np.array(tokens, dtype=object)
        self.sizes = np.array([len(token) for token in tokens], np.int64)
        self.listed = np.array([f"{i}{mark}" for i in range(len(tokens)) for mark in ("," + after)], dtype=object)

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(self.tokens[ids].tolist()) == text


class BytePairs(Vocabulary):
    """A byte-level BPE vocabulary from the content of its rank file."""

    def __init__(self, ranks: bytes) -> None:
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("bpe", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})
        super().__init__(sorted(tokens, key=tokens.__getitem__), "|")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.encoding.encode_ordinary(" " + text), np.int64) for text in texts]


class Pieces(Vocabulary):
    """A sentence-piece vocabulary from the content of its model file."""

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        super().__init__([
            bytes([int(piece[3:-1], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, map(self.processor.id_to_piece, ids), strict=True)], ";")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.processor.encode(texts, num_threads=1)]


def align(starts: np.ndarray, ends: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, group, linked) of tokens of two sides that cover the same line without gaps.

    ``order`` sorts them by start, the first side before the second; ``group``
    numbers their groups in that order. Where ``linked`` holds, the last token
    of each side up to there overlap.
    """
    order = np.lexsort((second, starts))
    starts, furthest = starts[order], np.maximum.accumulate(ends[order])
    begins = np.append(True, starts[1:] >= furthest[:-1])
    return order, np.cumsum(begins) - 1, np.append(starts[1:] != starts[:-1], True)


def _last_of_group(groups: np.ndarray) -> np.ndarray:
    return np.append(groups[1:] != groups[:-1], True)


def align_texts(texts: list[str], one: Vocabulary, other: Vocabulary) -> pd.DataFrame:
    """The columns of ``_SCHEMA`` but the first, for texts that may be empty."""
    a_ids, b_ids = one.encode(texts), other.encode(texts)
    for i, text in enumerate(texts):
        spelled = b" " + text.encode("utf-8", "replace")
        if not text or not one.spells(a_ids[i], spelled) or not other.spells(b_ids[i], spelled):
            a_ids[i] = b_ids[i] = np.zeros(0, np.int64)
    n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a_ids, b_ids))
    a, b = np.concatenate(a_ids), np.concatenate(b_ids)
    result = pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": 0, "n_links": 0, "groups": ""})
    result["pairs"] = result["times"] = pd.Series([np.zeros(0, np.int64)] * len(texts), dtype=object)
    if not len(a):
        return result

    ends = np.concatenate([np.cumsum(one.sizes[a]), np.cumsum(other.sizes[b])])
    starts = ends - np.concatenate([one.sizes[a], other.sizes[b]])
    order, group, linked = align(starts, ends, np.repeat([0, 1], [len(a), len(b)]))
    is_a = order < len(a)
    a_group, b_group = group[is_a], group[~is_a]
    document = np.repeat(np.arange(len(texts)), n_a)

    # A group lists its tokens of the first side, then those of the second.
    a_last, b_last = _last_of_group(a_group), _last_of_group(b_group)
    listing = np.empty(len(order), dtype=object)
    before = np.append(0, np.flatnonzero(b_last) + 1)[a_group]
    listing[np.arange(len(a)) + before] = one.listed[2 * a + a_last]
    listing[np.arange(len(b)) + np.flatnonzero(a_last)[b_group] + 1] = other.listed[2 * b + b_last]

    link_a, link_b = np.cumsum(is_a)[linked] - 1, np.cumsum(~is_a)[linked] - 1
    n_pairs = len(one.sizes) * len(other.sizes)
    keys, times = np.unique(document[link_a] * n_pairs + a[link_a] * len(other.sizes) + b[link_b], return_counts=True)
    cuts = np.searchsorted(keys, np.arange(len(texts) + 1) * n_pairs)
    edges = np.append(0, np.cumsum(n_a + n_b))
    result["n_groups"] = np.bincount(document[a_last], minlength=len(texts))
    result["n_links"] = np.bincount(document[link_a], minlength=len(texts))
    result["groups"] = [
        hashlib.sha256("".join(listing[low:high].tolist())[:-1].encode()).hexdigest() if high > low else ""
        for low, high in zip(edges, edges[1:], strict=False)]
    for name, values in (("pairs", keys % n_pairs), ("times", times)):
        result[name] = pd.Series([values[low:high] for low, high in zip(cuts, cuts[1:], strict=False)], dtype=object)
    return result


def _batches(texts: list[str]) -> Iterator[slice]:
    """Slices of ``texts`` with about ``_BATCH_CHARS`` characters each."""
    start, size = 0, 0
    for at, text in enumerate(texts, 1):
        size += len(text)
        if size >= _BATCH_CHARS or at == len(texts):
            yield slice(start, at)
            start, size = at, 0


def _sums(tokens: DataFrame, n_other: int) -> DataFrame:
    """(row, n_best, count_sum): how common the pairs are that each row of ``tokens`` links."""
    holders = tokens.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("holders"))
    same_a = Window.partitionBy(F.floor(F.col("pair") / n_other))
    counts = saved(holders.withColumn("best", F.col("holders") == F.max("holders").over(same_a)))
    total = counts.agg(F.sum("holders")).first()[0] or 0
    is_frequent = F.col("holders") * _FREQUENT >= total
    frequent = F.broadcast(counts.where(is_frequent))
    links = tokens.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    rare = links.join(frequent, "pair", "left_anti").join(counts.where(~is_frequent), "pair")
    return links.join(frequent, "pair").unionByName(rare).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("holders")).alias("count_sum"))


def align_tokenizers(
    docs: DataFrame, ranks_file: str | None = None, model_file: str | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and a sentence-piece model (B) overlap in each document.

    Both encode the text with a space before it. Columns: the id; ``n_a`` and
    ``n_b`` tokens; ``n_groups``, the stretches between common cuts; ``n_links``,
    the overlapping pairs of tokens; ``n_best``, links to the B token that the
    most documents link with this A token; ``count_sum``, the documents that
    hold each link's pair, summed up; and ``groups_sha256``, a digest of the
    groups' ids. Missing and empty texts, and texts that a tokenizer does not
    spell back, have no tokens and zeros. Rows that repeat an id count one by
    one. The files default to ``byte_bpe_50k.tiktoken`` and
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR; the driver reads them
    and the tasks get their content.
    """
    spark, contents = docs.sparkSession, []
    for path, default in ((ranks_file, "byte_bpe_50k.tiktoken"), (model_file, "piece_bpe_32k.model")):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], default), "rb") as file:
            contents.append(file.read())
    shared = spark.sparkContext.broadcast(contents)
    n_other = sentencepiece.SentencePieceProcessor(model_proto=contents[1]).get_piece_size()

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        one, other = BytePairs(shared.value[0]), Pieces(shared.value[1])
        for batch in batches:
            texts = batch["text"].tolist()
            for part in _batches(texts):
                found = align_texts(texts[part], one, other)
                found.insert(0, "document", batch["document"].iloc[part].astype("Int64").to_numpy())
                yield found.astype({"document": "Int64"})

    path = f"{new_work_dir(spark, 'alignment')}/tokens.parquet"
    docs.select(F.col(id_col).cast("long").alias("document"), whole_text(text_col).alias("text")).mapInPandas(
        tokenize, _SCHEMA).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    tokens = spark.read.parquet(path)
    return tokens.join(_sums(tokens, n_other), "row", "left").select(
        F.col("document").alias(id_col), *_COUNTS,
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")],
        F.col("groups").alias("groups_sha256"))
