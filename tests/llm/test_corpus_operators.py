"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows.

Addresses, card numbers, credentials and insults below are invented for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
import tokenizers
from pyspark.sql import functions as F

from postpulse.llm import (
    credentials, exact_duplicates, mixing, near_duplicates, packing, private_data, quality, queries, search,
    toxicity, url_filter,
)
from table_checks import assert_same_rows, data_root, duck

SCHEMA = "doc_id long, text string, lang string, source string, slot string, row string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, ties, missing values, one very long text, and columns named like internal ones."""
    rng = random.Random(4)
    base = words(rng, 200)
    texts = [base, base.upper(), base + " end", "start " + base, None, "", "   \n", "one", "One", words(rng, 60_000)]
    texts += [words(rng, rng.randint(1, 400)) for _ in range(60)]
    changed = base.split(" ")
    changed[100] = "new"
    texts.append(" ".join(changed))
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    rows += [rows[20], (None, "no id", "en", "s1", None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_keep_the_largest_id(docs, nothing):
    marked = exact_duplicates.mark_duplicates(docs).collect()
    texts = [(r.doc_id, (r.text or "").lower()) for r in docs.collect()]
    for r in marked:
        digest = {i for i, t in texts if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256}
        assert r.keep_id == max((i for i in digest if i is not None), default=None)
    assert sum(r.kept for r in marked) == len({t for _, t in texts}) == exact_duplicates.drop_duplicates(docs).count()
    assert exact_duplicates.mark_duplicates(nothing).count() == 0


def test_frequent_digests_give_the_same_result(docs):
    rows = docs.select(F.coalesce("text", F.lit("")).alias("key"), F.col("doc_id").alias("id"))
    few, many = (exact_duplicates.elect(rows, "key", "id", frequent=n).collect() for n in (1, 500))
    assert_same_rows(few, many)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_exact_copies_match_sql(spark, name):
    folder = str(data_root() / name)
    con = duck(folder)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert_same_rows(queries.exact_copies(spark, folder).collect(), con.execute(queries.EXACT_COPIES_SQL).fetchall())


def test_near_copies_match_brute_force(docs, nothing):
    found = {r.doc_id: r for r in near_duplicates.find_near_duplicates(docs).collect() if r.doc_id is not None}
    sets = {}
    for r in docs.where("doc_id IS NOT NULL").collect():
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:  # as many rounds as a chain of links could need
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
        if all(least[i] == found[i].component_id for i in sets):
            break
    assert {i: r.component_id for i, r in found.items()} == least
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates.find_near_duplicates(nothing).count() == 0


def test_crowded_regions_lose_no_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "REGION_SIZE", 8)
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 3000)
    rng = random.Random(2)
    base = words(rng, 300).split(" ")
    rows = [(i, " ".join([*base[:-1], f"w{i}"])) for i in range(60)] + [(100 + i, words(rng, 50)) for i in range(9)]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found if r.doc_id < 100} == {0}
    assert all(r.kept for r in found if r.doc_id >= 100)


def test_pairs_in_a_large_family_are_found(spark, monkeypatch):
    """All texts share a passage but only pairs are near copies: 0.81 within a pair, 0.78 otherwise."""
    monkeypatch.setattr(near_duplicates, "REGION_SIZE", 8)
    monkeypatch.setattr(near_duplicates, "PART_SIZE", 50)
    monkeypatch.setattr(near_duplicates, "GROUP_SHINGLES", 20_000)
    rng = random.Random(7)
    passage, rows = words(rng, 263), []
    for i in range(0, 300, 2):
        own = words(rng, 6)
        rows += [(i + k, f"{passage} {own} {words(rng, 31)}") for k in (0, 1)]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_packed_pieces_give_the_documents_back(docs, nothing):
    pieces = packing.pack_documents(docs, capacity=64, pool=20).collect()
    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter(
        b"".join(i.to_bytes(4, "little") for i in [*model.encode(r.text or "", add_special_tokens=False).ids, 0])
        for r in docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).collect())
    by_doc, filled = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        filled[p.sequence_id][p.offset] = p.length
        if p.doc_id is not None:
            by_doc[p.doc_id][p.start] = bytes(p.ids)
    assert Counter(b"".join(v for _, v in sorted(parts.items())) for parts in by_doc.values()) == want
    for parts in filled.values():
        total = 0
        for offset, length in sorted(parts.items()):
            assert offset == total
            total += length
        assert total & (total - 1) == 0 and total <= 64
    assert packing.pack_documents(nothing).count() == 0


def test_words_encoded_alone_equal_whole_texts():
    folder = os.environ["TOKENIZER_DIR"]
    model = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = packing.TokenBytes(file.read(), limit=50)
    texts = ["a  b", " a b ", "x \n y", "it's. 'll don't", "é² ½ x_y!!", "a<|endoftext|> b", "  q", "tab\t t", ""]
    rng = random.Random(1)
    texts += ["".join(rng.choices("ab 1.,'s\n\té中😀_-", k=40)) for _ in range(500)]
    for text in texts:
        ids = model.encode(text, add_special_tokens=False).ids
        assert encoder.of(text) == b"".join(i.to_bytes(4, "little") for i in ids), repr(text)


def test_fullest_subset_is_optimal():
    rng = random.Random(3)
    for _ in range(200):
        counts = [0] * 41
        for n in rng.choices(range(1, 40), k=6):
            counts[n] += 1
        chosen = packing.fullest_subset(counts, 40)
        assert all(0 < n <= counts[length] for length, n in chosen.items())
        longest = max(i for i, n in enumerate(counts) if n)
        sums = {longest}
        for length in [i for i, n in enumerate(counts) for _ in range(n - (i == longest))]:
            sums |= {s + length for s in sums}
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= 40)


def test_mix_meets_its_targets(docs, nothing):
    plan = mixing.plan_copies(docs).collect()
    assert_same_rows(plan, mixing.plan_copies(docs).collect())
    size = sum(r["size"] for r in plan)
    targets = {(r.source_size, r.target) for r in plan}
    assert math.isclose(sum(t for _, t in targets), 1.5 * size)
    assert all(r.copies in (0, 1, 2) and r.target <= 2 * r.source_size for r in plan)
    assert sum(r.copies for r in plan) == mixing.mix_sources(docs).count()
    assert mixing.plan_copies(nothing).count() == 0


def test_personal_data_and_telling_words(spark, docs, nothing):
    text = "mail Amy amy.b@mail.example.com at 10.0.0.1 or 999.1.1.1, card 4111 1111 1111 1111, +1 (555) 010-9999"
    kinds = [s[1] for s in private_data.entity_spans(text)]
    assert [private_data.KINDS[k] for k in kinds] == ["email", "ip", "card", "phone"]
    assert private_data.entity_spans("a" * 200_000 + "1" * 200_000) == []
    rows = [(i, f"write to zebulon zeb@mail.example.com {w} please") for i, w in enumerate("one two three four".split())]
    rows += [(10 + i, "please write soon") for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = {r.doc_id: r.text for r in private_data.sanitise(frame).collect()}
    assert cleaned[0] == "write to  [email] one please" and cleaned[10] == "please write soon"
    assert private_data.find_private_data(docs).count() == docs.count()
    assert private_data.find_private_data(nothing).count() == 0


def test_telling_words_are_removed_everywhere(spark):
    """The name and address are made up."""
    far = "so it goes on and on " * 10
    rows = [(i, f"write to zebulon zeb@mail.example.com {far} Zebulon") for i in range(4)] + [(5, "ask zebulon soon")]
    rows += [(10 + i, f"write and ask soon {far}") for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = {r.doc_id: r.text for r in private_data.sanitise(frame).collect()}
    assert cleaned[0] == f"write to  [email] {far} " and cleaned[5] == "ask  soon" and cleaned[10] == rows[5][1]


def test_short_and_distant_names_are_telling(spark):
    """The names and addresses are made up."""
    far = "so it goes on and on " * 10
    rows = [(i, f"Kim {far} kim@mail.example.com 请找李明吧") for i in range(4)] + [(5, "ask Kim"), (6, "李明 soon")]
    rows += [(10 + i, f"write and ask soon {far} 请找吧") for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = {r.doc_id: r.text for r in private_data.sanitise(frame).collect()}
    assert cleaned[0].startswith(f" {far} [email] ") and "李明" not in cleaned[0]
    assert cleaned[5] == "ask " and cleaned[6] == " soon" and cleaned[10] == rows[6][1]


def test_secrets_by_owner(spark, docs, nothing):
    example, own, opaque = "token = EXAMPLE_TOKEN_1", "password: hunter2hunter2", "Zk3nQ8vLw2Xc7Rt5Yp1M"
    rows = [(i, f"é {example}", "en", f"s{i}") for i in range(4)] + [(9, f"{own} {opaque} token=short {example}", "en", "s9")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.secrets for r in credentials.find_secrets(frame).collect()}
    assert [(s.start, s.end, s.kind, s.owners, s.live) for s in found[0]] == [(2, 2 + len(example), "assign", 5, False)]
    assert [(s.kind, s.live) for s in found[9]] == [("assign", True), ("opaque", True), ("assign", False)]
    assert credentials.find_secrets(docs).count() == docs.count()
    assert credentials.find_secrets(nothing).count() == 0


def test_listed_secrets_tell_copies_from_live_ones(spark, tmp_path):
    """The credentials are made up."""
    rows = [(i, "token = EXAMPLE_TOKEN_1", "en", f"s{i}") for i in range(4)]
    rows += [(9, "password: hunter2hunter2 token = EXAMPLE_TOKEN_1", "en", "s3"), (10, "none", "en", "s3")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r.ownership for r in queries.document_secrets(spark, str(tmp_path)).collect()}
    assert (found[0], found[9], found[10]) == ("4:4:false", "1:1:true,4:4:false", "")


def test_search_finds_the_best_by_brute_force(docs, nothing):
    found = defaultdict(list)
    for r in search.search_top(docs, F.col("doc_id") % 20 == 0, k=5, shard=16).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.doc_id, round(r.score, 6)))
    bags = [(r.doc_id, Counter((r.text or "").encode().lower().split())) for r in docs.where("doc_id IS NOT NULL").collect()]
    n, mean = len(bags), sum(sum(b.values()) for _, b in bags) / len(bags)
    seen = Counter(w for _, b in bags for w in b)

    def score(query: Counter, bag: Counter) -> float:
        norm = search.K1 * (1 - search.B + search.B * sum(bag.values()) / mean)
        return sum(math.log(1 + (n - seen[w] + 0.5) / (seen[w] + 0.5)) * bag[w] * (search.K1 + 1) / (bag[w] + norm)
                   for w in query if w in bag)

    for i, query in dict(bags).items():
        if i % 20 == 0:
            best = sorted((-round(score(query, b), 9), j) for j, b in bags)[:5]
            assert found[i] == [(j, round(-s, 6)) for s, j in best if s], i
    assert search.search_top(nothing, F.col("doc_id") % 20 == 0).count() == 0


def test_url_rules_and_trees(spark):
    urls = ["HTTP://A.Example.NET/en/1", "http://net/de", "http://x.org/fr/?a=1", "ftp://b.com/x#y", None, "no scheme", ""]
    rows = [(i, u) for i, u in enumerate(urls)] + [(None, f"http://h{i}.net/{i}") for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, queries.URL_RULES).collect() if r.page_id is not None}
    assert (found[0].host, found[0].path, found[0].rule) == ("a.example.net", "/en/1", "example.net/en/")
    assert [found[i].rule for i in range(7)] == ["example.net/en/", "net/", "org/fr/", None, None, None, None]
    assert all(found[i].verdict in ("allow", "block") for i in found) and (found[4].host, found[5].path) == ("", "")
    assert url_filter.judge_urls(pages.limit(0), queries.URL_RULES).count() == 0


@pytest.mark.parametrize("query, label, least", [
    (queries.document_quality, "quality", 0.95), (queries.document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, query, label, least):
    folder = str(data_root() / "sf0.1")
    scored = query(spark, folder)
    known = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    right = scored.where("held_out").join(known, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
    assert right.first()[0] >= least
    held = {r.doc_id for r in scored.where("held_out").collect()}
    folds, fold = (5, 0) if label == "quality" else (3, 1)
    assert all((zlib.crc32(str(i).encode()) % folds == fold) == (i in held) for i in range(500))


def test_classifiers_take_odd_texts_and_no_labels(docs, nothing):
    labels = nothing.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    good = docs.select(quality.quality_score(quality.fit_quality(docs, labels)).alias("s")).collect()
    toxic = docs.select(toxicity.toxicity_score(toxicity.fit_toxicity(docs, labels)).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in [*good, *toxic]) and len(good) == docs.count()


def test_disguised_insults_and_exceptions():
    model = toxicity.ToxicityModel({"moron ": 5.0, "trash ": 5.0, "vequ": 4.0})
    automaton = model.automaton()
    severe = [model.severity(t, automaton) > 0 for t in (
        "you m0r0n!", "you mоrоn", "oxymoron", "vequaire", "lovequ", "the trash can", "trash", "moronic", "")]
    assert severe == [True, True, False, True, False, False, True, False, False]
    assert toxicity.fold("A1B 2026") == "aib 2026"


def test_every_insult_is_learned(spark):
    """One insult in all toxic texts does not push out another that stands beside it; the texts are made up."""
    rng = random.Random(8)
    rows = [(i, f"{words(rng, 20)} you {'moron pathetic' if i % 2 else 'moron'} {words(rng, 20)}", 1) for i in range(40)]
    rows += [(100 + i, f"{words(rng, 20)} you follow the path {words(rng, 20)}", 0) for i in range(160)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.drop("toxic"), frame.drop("text"))
    texts = spark.createDataFrame([(t,) for t in ("how pathetic", "what a moron", "a path")], "text string")
    severe = [r.s > 0.5 for r in texts.select(toxicity.toxicity_score(model).alias("s")).collect()]
    assert severe == [True, True, False]
