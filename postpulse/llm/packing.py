"""Packing documents into fixed windows of tokens with as little padding as possible.

Each document becomes token ids plus an end mark. Whole windows are cut off its
front; what remains is shorter than a window and waits in a pool. For every
further window, a subset-sum over the lengths in the pool, kept as the bits of
one integer, finds the multiset of remainders that comes closest to filling it.
Tokenizing and packing happen in the task that reads the documents, so no text
or token is shuffled, and the pool has a fixed size.
"""

from __future__ import annotations

import base64
import os
import re
import string
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.common import whole_text

PIECES = T.StructType([
    T.StructField("document", T.LongType()), T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("window", T.LongType()),
    T.StructField("offset", T.LongType()),
])
#: How a text is split before byte pairs are joined, and the one token with a text of its own.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_ID_BYTES = 4


class TokenBytes(dict):
    """Token ids of texts as little-endian unsigned 32-bit numbers, for a byte-level BPE vocabulary.

    Such a vocabulary never joins a word to what stands before its leading
    space, so a text without doubled white space is its space-led words one
    after another. Each is encoded once and remembered, up to ``limit`` words.
    ``ranks`` is the content of a rank file: a base64 token and its id per line.
    """

    def __init__(self, ranks: bytes, limit: int = 500_000) -> None:
        super().__init__()
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        special = {END_OF_TEXT: len(tokens)}
        self.encoding = tiktoken.Encoding("bpe", pat_str=WORDS, mergeable_ranks=tokens, special_tokens=special)
        self.limit = limit

    def encode(self, text: str) -> bytes:
        ids = self.encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else (
            self.encoding.encode_ordinary(text))
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        stem = word.rstrip(string.punctuation)
        if stem != word and stem.isalpha():  # letters and the marks after them are split in any case
            found = self[stem] + self.encode(word[len(stem):])
        else:
            found = self.encode(" " + word)
        self[word] = found
        return found

    def of(self, text: str) -> bytes:
        if _SPACE_AFTER_SPACE.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def fullest_subset(counts: Sequence[int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best: {length: number}.

    ``counts[n]`` pieces of length n are at hand, of at least one length. The
    longest always goes in, so that hard pieces leave first. For the room beside
    it, bit s of ``reachable`` says that the lengths looked at so far can sum to
    s; they come longest first and stop once the room can be filled exactly.
    Walking back through the earlier integers recovers the numbers.
    """
    longest = next(n for n in range(capacity, 0, -1) if counts[n])
    room, reachable = capacity - longest, 1
    steps: list[tuple[int, int]] = []
    for length in range(room, 0, -1):
        if reachable >> room:
            break
        for _ in range(min(counts[length] - (length == longest), room // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & ((2 << room) - 1)
    left, chosen = reachable.bit_length() - 1, defaultdict(int, {longest: 1})
    for length, earlier in reversed(steps):
        if not earlier >> left & 1:
            chosen[length] += 1
            left -= length
    return dict(chosen)


def _powers_of_two(total: int) -> list[int]:
    return [1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1]


def pack(documents: Iterable[tuple[int, bytes]], capacity: int, pool: int) -> Iterator[tuple]:
    """Pieces (document, start, length, ids, doc_tokens, window, offset) of (document, ids) pairs.

    Every window is full except the last few, whose lengths are powers of two
    and need no padding either. ``pool`` remainders wait at most.
    """
    waiting: list[list[tuple]] = [[] for _ in range(capacity + 1)]
    counts = [0] * (capacity + 1)
    held, window = 0, 0

    def fill() -> list[tuple]:
        nonlocal held
        pieces = []
        for length, number in fullest_subset(counts, capacity).items():
            pieces += [waiting[length].pop() for _ in range(number)]
            counts[length] -= number
            held -= number
        return pieces

    def lay(pieces: list[tuple], lengths: list[int]) -> Iterator[tuple]:
        """Lay pieces one after another over windows of ``lengths``, cutting where one ends."""
        nonlocal window
        room, offset, lengths = lengths[0], 0, lengths[1:]
        for document, start, ids, total in pieces:
            while ids:
                part = ids[: (room - offset) * _ID_BYTES]
                n = len(part) // _ID_BYTES
                yield document, start, n, part, total, window, offset
                ids, start, offset = ids[len(part):], start + n, offset + n
                if offset == room:
                    window, offset = window + 1, 0
                    room, lengths = (lengths[0], lengths[1:]) if lengths else (capacity, [])

    short: list[tuple] = []

    def settle(pieces: list[tuple]) -> Iterator[tuple]:
        """Lay a full choice; keep one that leaves room until there is enough to cut it full."""
        nonlocal short
        if sum(len(p[2]) for p in pieces) == capacity * _ID_BYTES:
            yield from lay(pieces, [capacity])
            return
        short += pieces
        total = sum(len(p[2]) for p in short) // _ID_BYTES
        if total >= capacity:
            kept, room = [], total // capacity * capacity
            laid = []
            for document, start, ids, tokens in short:
                n = min(room, len(ids) // _ID_BYTES)
                if n:
                    laid.append((document, start, ids[: n * _ID_BYTES], tokens))
                if len(ids) > n * _ID_BYTES:
                    kept.append((document, start + n, ids[n * _ID_BYTES:], tokens))
                room -= n
            short = kept
            yield from lay(laid, [capacity] * (total // capacity))

    for document, ids in documents:
        total = len(ids) // _ID_BYTES
        whole = total // capacity * capacity
        if whole:
            yield from lay([(document, 0, ids[: whole * _ID_BYTES], total)], [capacity] * (whole // capacity))
        if total > whole:
            waiting[total - whole].append((document, whole, ids[whole * _ID_BYTES:], total))
            counts[total - whole] += 1
            held += 1
        while held > pool:
            yield from settle(fill())
    while held:
        yield from settle(fill())
    if short:
        yield from lay(short, _powers_of_two(sum(len(p[2]) for p in short) // _ID_BYTES))


def pack_documents(
    docs: DataFrame, vocabulary_file: str | None = None, capacity: int = 1024, end_id: int = 0, pool: int = 4096,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pieces of all documents with their places in windows of at most ``capacity`` tokens.

    Columns: the id, ``start`` and ``length`` of the piece in its document,
    ``ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens`` with the
    end mark, ``sequence_id`` and the ``offset`` in that sequence.
    ``vocabulary_file`` is a byte-level BPE rank file
    (default: ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR); the driver
    reads it and the tasks get its content. A missing or empty text is just
    the end mark; rows that repeat an id are packed one by one.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(_ID_BYTES, "little")

    def tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = TokenBytes(ranks.value).of

        def encoded() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                for document, text in zip(batch["document"].astype("Int64"), batch["text"], strict=True):
                    yield document, encode(text) + end

        rows: list[tuple] = []
        size = 0
        for piece in pack(encoded(), capacity, pool):
            rows.append(piece)
            size += len(piece[3])
            if size > 16 << 20:
                yield pd.DataFrame(rows, columns=PIECES.names).astype({"document": "Int64"})
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=PIECES.names).astype({"document": "Int64"})

    texts = docs.select(F.col(id_col).cast("long").alias("document"), whole_text(text_col).alias("text"))
    sequence = F.shiftleft(F.spark_partition_id().cast("long"), 33) + F.col("window")
    return texts.mapInPandas(tasks, PIECES).select(
        F.col("document").alias(id_col), "start", "length", "ids", "doc_tokens", sequence.alias("sequence_id"), "offset"
    )
