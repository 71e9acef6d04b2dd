"""Fingerprints, block ranking and token alignment against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from postpulse.llm import alignment, queries, ranking
from postpulse.llm.fingerprints import as_text, fingerprint, likeness
from table_checks import assert_same_rows, data_root, duck

SCHEMA = "doc_id long, text string, pair string, row string, id long"
ODD_TEXTS = [
    None, "", " ", "one", "One, two; THREE", "a  b   c\n d\t", "▁under ▁ bar", "<|endoftext|> and <s>", "né Ñandú ÀB 漢字かな",
    "👩‍👩‍👧 emoji ﬁ ligature", "x" * 3000, "tie of terms", "tie of terms", "\u0085next line break", "it's we'll 12345 $$$!!",
]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    texts = ODD_TEXTS + [" ".join("".join(rng.choices("aeinst", k=rng.randint(1, 6))) for _ in range(n))
                         for n in (5, 40, 300, 20_000)]
    rows = [(i * 3, t, "x", "y", 1) for i, t in enumerate(texts)] + [(9, texts[3], None, None, 2), (None, "one two", "", "", 3)]
    return spark.createDataFrame(rows, SCHEMA).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def runs(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = (text or "").split(" ")
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def test_likeness_estimates_the_share_of_common_word_runs(spark, nothing):
    rng = random.Random(1)
    words = [str(n) for n in range(2000)]
    pairs = [("", ""), ("", "one"), (None, ""), ("one two", "one two"), ("one two", "two one")]
    for n in (8, 60, 500, 2000):
        for share in (0.0, 0.3, 0.6, 0.9, 1.0):
            text = rng.sample(words, n)
            kept = int(n * share)
            pairs.append((" ".join(text), " ".join(text[:kept] + rng.sample(words, n - kept))))
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    a, b = fingerprint(F.col("a")), fingerprint(F.col("b"))
    found = df.select("a", "b", likeness(a, b).alias("near"), as_text(a).alias("one"), as_text(b).alias("other")).collect()
    errors = []
    for r in found:
        errors.append(r.near - len(runs(r.a) & runs(r.b)) / len(runs(r.a) | runs(r.b)))
        assert (r.one == r.other) == ((r.a or "") == (r.b or ""))
        assert len(r.one) == 256 and 0 <= r.near <= 1
    assert max(map(abs, errors)) < 0.12
    assert abs(sum(errors) / len(errors)) < 0.02
    assert nothing.select(fingerprint(F.col("text"))).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ranked_documents_match_sql(spark, name):
    folder = str(data_root() / name)
    con = duck(folder)
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    assert_same_rows(queries.ranked_documents(spark, folder).collect(), con.execute(queries.RANKED_DOCUMENTS_SQL).fetchall())


def test_ranking_is_the_same_in_any_groups_and_tiles(spark, docs, nothing, monkeypatch):
    items = spark.createDataFrame(
        [("a", "one TIE two"), ("b", "tie of terms"), ("b", "one"), ("c", None), ("d", "?!"), (None, "one"), ("e", "ñandú")],
        "item_id string, text string")
    whole = ranking.rank_documents(docs, items, k=3).collect()
    assert {r.item_id for r in whole} == {"a", "b"}  # only A-Z is lower-cased
    assert [r.doc_id for r in sorted(whole, key=lambda r: r["rank"]) if r.item_id == "b"][:2] == [33, 36]
    monkeypatch.setattr(ranking, "_DOCS", 2)
    monkeypatch.setattr(ranking, "_EXACT", 1 << 36)
    assert_same_rows(ranking.rank_documents(docs, items, k=3, group_bytes=8, tile_items=1).collect(), whole)
    assert ranking.rank_documents(nothing, items).count() == ranking.rank_documents(docs, items.limit(0)).count() == 0


def test_aligned_tokens_match_brute_force(docs, nothing):
    folder = os.environ["TOKENIZER_DIR"]
    byte_bpe = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    decode = {chr(c): c for c in printable} | {
        chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in printable)}

    def tokens(text: str | None) -> tuple[list, list]:
        """(id, start, end) of each token of both sides."""
        if not text:
            return [], []
        sides = []
        coded = byte_bpe.encode(" " + text, add_special_tokens=False).ids
        sides.append([(i, bytes(decode[c] for c in byte_bpe.id_to_token(i))) for i in coded])
        sides.append([(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
                      for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]])
        if any(b"".join(b for _, b in side) != (" " + text).encode() for side in sides):
            return [], []
        placed = []
        for side in sides:
            at, out = 0, []
            for i, spelled in side:
                out.append((i, at, at + len(spelled)))
                at += len(spelled)
            placed.append(out)
        return placed[0], placed[1]

    def links(a: list, b: list) -> list[tuple[int, int]]:
        found, first = [], 0
        for i, start, end in a:
            while first < len(b) and b[first][2] <= start:
                first += 1
            at = first
            while at < len(b) and b[at][1] < end:
                found.append((i, b[at][0]))
                at += 1
        return found

    rows = [(r.doc_id, *tokens(r.text)) for r in docs.collect()]
    holders = Counter(pair for _, a, b in rows for pair in set(links(a, b)))
    most = defaultdict(int)
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    expected = []
    for doc_id, a, b in rows:
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = ["|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b))
                  for low, high in zip([0, *cuts], cuts, strict=False)] if len(a) < 10_000 else None
        linked = links(a, b)
        expected.append((
            doc_id, len(a), len(b), len(cuts), len(linked), sum(holders[p] == most[p[0]] for p in linked),
            sum(holders[p] for p in linked),
            None if groups is None else hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    found = alignment.align_tokenizers(docs).collect()
    long = {r[0] for r in expected if r[-1] is None}
    assert_same_rows([(*r[:-1], None if r.doc_id in long else r.groups_sha256) for r in found], expected)
    assert sum(r.n_a == 0 for r in found) >= 2
    assert alignment.align_tokenizers(nothing).count() == 0


def test_rare_pairs_are_counted_like_frequent_ones(docs, monkeypatch):
    whole = alignment.align_tokenizers(docs).collect()
    monkeypatch.setattr(alignment, "_FREQUENT", 8)
    assert_same_rows(alignment.align_tokenizers(docs).collect(), whole)
