"""What the test modules share: a Spark session, the tables' folder, DuckDB views, row comparison and a term hash."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from collections import Counter
from pathlib import Path

TABLES = [
    "tweets", "raw_lines", "corpus", "corpus_lines", "scores", "lexicon", "emoticons",
    "stopwords", "keywords", "replace_rules",
]


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and sf0.1 tables")
    return Path(root)


def new_session():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="postpulse-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("postpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return session


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist(), digits)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, digits)) for k, v in value.items()))
    return value


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(normalize(v, digits) for v in row) for row in rows)


def assert_same_rows(actual, expected, digits: int = 9, show: int = 5):
    a, e = as_multiset(actual, digits), as_multiset(expected, digits)
    if a == e:
        return
    missing = list((e - a).elements())[:show]
    extra = list((a - e).elements())[:show]
    raise AssertionError(
        f"{sum(a.values())} rows vs {sum(e.values())} expected;\n missing: {missing}\n unexpected: {extra}"
    )


# MurmurHash3 as its authors state it, to check hashed features against.
SEED = 42
_C1 = 0xCC9E2D51
_C2 = 0x1B873593
_MASK = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & _MASK


def _mix_k(k: int) -> int:
    k = (k * _C1) & _MASK
    k = _rotl(k, 15)
    return (k * _C2) & _MASK


def murmur3_32(data: bytes, seed: int = SEED) -> int:
    """MurmurHash3 x86 32-bit of ``data``, as a signed 32-bit integer."""
    h = seed & _MASK
    n = len(data)
    full = n - n % 4
    for i in range(0, full, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        h ^= _mix_k(k)
        h = _rotl(h, 13)
        h = (h * 5 + 0xE6546B64) & _MASK
    tail = data[full:]
    if tail:
        k = int.from_bytes(tail, "little")
        h ^= _mix_k(k)
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _MASK
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def term_bucket(term: str, num_features: int) -> int:
    """The ``HashingTF`` bucket of a term."""
    return murmur3_32(term.encode("utf-8")) % num_features
