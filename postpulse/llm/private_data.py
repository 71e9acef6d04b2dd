"""Personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Each
value is a protected entity. Co-occurrence over the whole corpus then tells how
much a word in an entity's documents reveals of it: a word that is hardly ever written
without one entity identifies it as well as the entity's own value, and becomes
part of what is removed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.common import content_key, saved, whole_text

#: Kinds in the order of a listing.
KINDS = ("email", "ip", "card", "phone", "term")
PATTERN_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[^\W\d_]+")
#: Chinese is written without spaces, so any two neighbouring characters count as a word as well.
_HAN_PAIR = re.compile("(?=([㐀-鿿]{2}))")
#: Hash slots of the terms looked for, and how many one piece of the bitmap holds.
_SLOTS, _PIECE = 1 << 24, 1 << 15
_HELD = 1 << 21


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses, found from their ``@`` so that long runs of letters cost nothing extra."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def entity_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all personal data in ``text``, in order of start and kind."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _hashes(words: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False).view(np.int64)


def _hidden(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with spaces in place of the spans."""
    out, at = [], 0
    for start, _, end in spans:
        if end > at:
            start = max(start, at)
            out += [text[at:start], " " * (end - start)]
            at = end
    return "".join(out) + text[at:]


def _vocabulary(text: str) -> set[str]:
    words = set(_TERM.findall(text))
    return words if text.isascii() else words.union(_HAN_PAIR.findall(text))


def _may_name(word: str) -> bool:
    """Whether ``word`` can give an entity away: up to three small letters, such as "to", are no name."""
    return len(word) > 3 or not word.islower()


def _places(text: str) -> Iterator[tuple[int, str]]:
    """Every word with its start."""
    yield from ((m.start(), m[0]) for m in _TERM.finditer(text))
    if not text.isascii():
        yield from ((m.start(), m[1]) for m in _HAN_PAIR.finditer(text))


def _batches(rows: Callable[[pd.DataFrame], dict]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    return lambda batches: (pd.DataFrame(rows(batch)) for batch in batches)


def find_private_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: int = 3, certainty: float = 0.5,
    bits: float = 6.0,
) -> DataFrame:
    """One row per document: ``key``, id and ``spans``, an array of (start, order, end, kind).

    Positions count code points, with the end exclusive. Besides the patterns'
    matches, words are listed as ``term`` wherever they occur when they share
    at least ``support`` documents with one entity, at least ``certainty`` of
    all documents with the word, and raise the entity's probability by at
    least ``bits`` of information. Missing texts are empty;
    rows that repeat an id are listed one by one.
    """
    texts = docs.select(content_key(id_col, text_col).alias("key"), F.col(id_col).cast("string").alias("id"),
                        whole_text(text_col).alias("text"))

    def find(batch: pd.DataFrame) -> dict:
        spans = [entity_spans(t) for t in batch["text"]]
        entities = [np.unique(_hashes([t[a:b].lower() for a, _, b in found])) if found else [] for t, found in zip(
            batch["text"], spans, strict=True)]
        terms = []
        for text, found in zip(batch["text"], spans, strict=True):
            words = {w.lower() for w in _vocabulary(_hidden(text, found)) if _may_name(w)} if found else ()
            terms.append(_hashes(list(words)) if words else [])
        spans = [[{"start": a, "order": k, "end": b, "kind": KINDS[k]} for a, k, b in found] for found in spans]
        return {"key": batch["key"], "id": batch["id"], "spans": spans, "entities": entities, "terms": terms}

    span = "array<struct<start:long,order:int,end:long,kind:string>>"
    found = saved(texts.mapInPandas(
        _batches(find), f"key string, id string, spans {span}, entities array<long>, terms array<long>"))

    # An entity in too few documents, or in too many to gain enough information, has no telling words.
    total = found.count()
    entities = found.select(F.explode("entities").alias("entity")).groupBy("entity").agg(
        F.count("*").alias("entity_docs")).where(
        (F.col("entity_docs") >= support) & (F.log2(F.lit(total) / F.col("entity_docs")) >= bits))
    pairs = found.select("terms", F.explode("entities").alias("entity")).join(entities, "entity").select(
        "entity", "entity_docs", F.explode("terms").alias("term"))
    pairs = saved(pairs.groupBy("term", "entity", "entity_docs").agg(F.count("*").alias("together")).where(
        F.col("together") >= support))
    # Documents with an entity are some of those with the term, so common words drop out before all texts are read.
    holders = found.where(F.size("entities") > 0).select(F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("holders"))
    pairs = saved(pairs.join(holders, "term").where(F.col("together") >= certainty * F.col("holders")).drop("holders"))
    everywhere = _document_counts(texts, pairs)
    share = F.col("together") / F.col("term_docs")
    telling = pairs.join(everywhere, "term").where(
        (share >= certainty) & (F.log2(share * total / F.col("entity_docs")) >= bits))
    terms = _occurrences(texts, saved(telling.select("term").distinct())).groupBy("key").agg(F.collect_set(F.struct(
        "start", F.lit(KINDS.index("term")).alias("order"), "end", F.lit("term").alias("kind"))).alias("terms"))
    none = F.array().cast(span)
    return found.select("key", "id", "spans").join(terms, "key", "left").select(
        "key", F.col("id").cast(docs.schema[id_col].dataType).alias(id_col),
        F.array_sort(F.concat("spans", F.coalesce(F.col("terms").cast(span), none))).alias("spans"))


def _wanted(terms: DataFrame) -> np.ndarray:
    """A bitmap of fixed size, packed, with the hash slots of ``terms``; it may also let others through."""
    slot = F.pmod("term", F.lit(_SLOTS))
    pieces = terms.groupBy(F.floor(slot / _PIECE).alias("piece")).agg(F.bitmap_construct_agg(slot % _PIECE).alias("bits"))
    wanted = np.zeros((_SLOTS // _PIECE, _PIECE // 8), np.uint8)
    for piece, bits in pieces.collect():
        wanted[piece] = np.frombuffer(bits, np.uint8)
    return wanted.ravel()


def _among(terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    slots = terms % _SLOTS
    return (wanted[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _occurrences(texts: DataFrame, telling: DataFrame) -> DataFrame:
    """(key, start, end) of every word of ``telling`` in any text, outside of the personal data itself."""
    wanted = _wanted(telling)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text in zip(batch["key"], batch["text"], strict=True):
                words = list(_vocabulary(text))
                terms = _hashes([w.lower() for w in words]) if words else np.zeros(0, np.int64)
                known = {words[i]: terms[i] for i in np.flatnonzero(_among(terms, wanted))}
                if known:
                    found += [(key, start, start + len(word), known[word]) for start, word in _places(
                        _hidden(text, entity_spans(text))) if word in known]
            yield pd.DataFrame(found, columns=["key", "start", "end", "term"])

    places = texts.select("key", "text").mapInPandas(find, "key string, start long, end long, term long")
    return places.join(telling, "term", "left_semi").select("key", "start", "end")


def _document_counts(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """(term, term_docs): in how many of all documents each term of ``pairs`` occurs.

    A bitmap of fixed size tells the tasks which words may matter. Each task adds
    up its counts and hands them on once, or whenever it holds ``_HELD`` terms.
    """
    wanted = _wanted(pairs)

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        terms, at = np.unique(np.concatenate([t for t, _ in parts]), return_inverse=True)
        return terms, np.bincount(at, np.concatenate([n for _, n in parts]), len(terms)).astype(np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                words = [w for text in batch["text"].iloc[at:at + 500] for w in {w.lower() for w in _vocabulary(text)}]
                terms = _hashes(words) if words else np.zeros(0, np.int64)
                held.append(np.unique(terms[_among(terms, wanted)], return_counts=True))
                size += len(held[-1][0])
                if size > _HELD:
                    held = [merged(held)]
                    size = len(held[0][0])
                    if size > _HELD // 2:
                        yield pd.DataFrame(dict(zip(("term", "n"), held.pop(), strict=True)))
                        size = 0
        if held:
            yield pd.DataFrame(dict(zip(("term", "n"), merged(held), strict=True)))

    return texts.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("term_docs"))


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits) -> DataFrame:
    """``docs`` with personal data replaced by its kind in brackets, such as ``[email]``, and telling words removed.

    A span that begins inside an earlier one is part of it.
    """
    spans = find_private_data(docs, id_col, text_col, **limits).where(F.size("spans") > 0).select(
        F.col("key").alias("_key"), F.col("spans").alias("_spans")).dropDuplicates(["_key"])

    @F.pandas_udf("string")
    def masked(texts: pd.Series, found: pd.Series) -> pd.Series:
        def mask(text: str, spans: list[dict] | None) -> str:
            out, at = [], 0
            for s in spans if spans is not None else []:
                if s["start"] >= at:
                    out += [text[at:s["start"]], "" if s["kind"] == "term" else f"[{s['kind']}]"]
                at = max(at, s["end"])
            return "".join(out) + text[at:]

        return pd.Series([None if t is None else mask(t, s) for t, s in zip(texts, found, strict=True)], dtype=object)

    rows = docs.select(F.struct("*").alias("_doc"), F.col(text_col).cast("string").alias("_text"),
                       content_key(id_col, text_col).alias("_key")).join(spans, "_key", "left")
    changed = F.col("_doc").withField(f"`{text_col}`", masked("_text", "_spans"))
    return rows.select(changed.alias("_doc")).select("_doc.*")
