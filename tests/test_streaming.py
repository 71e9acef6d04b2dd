"""Stream jobs on small landing folders built in the test.

All lines, ids and file names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from postpulse.streaming import jobs, landing


def _land(folder: str, name: str, lines: list[str], closed: dt.datetime, mtime: float) -> None:
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "line_no": pa.array(range(1, len(lines) + 1), pa.int64()),
            "line": pa.array(lines, pa.string()),
            "file_time": pa.array([closed] * len(lines), pa.timestamp("us", tz="UTC")),
            "file_name": pa.array([name] * len(lines), pa.string()),
        }
    )
    path = os.path.join(folder, f"{name.rsplit('/', 1)[-1]}.parquet")
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def _post(id_str: str, text: str = "nice round", ms: str = "1775127229617") -> str:
    return (
        f'{{"id": {id_str}, "id_str": "{id_str}", "created_at": "Thu Apr 02 10:53:49 +0000 2026", '
        f'"timestamp_ms": "{ms}", "text": "{text}"}}'
    )


def test_archiver_rolls_files_on_its_running_trigger(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    base = time.time() - 100
    first = [_post("11"), "", "{broken", _post("12")]
    second = [_post("13"), "   ", _post("11")]
    _land(landing, "a/Feed.100", first, dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc), base)
    _land(landing, "a/Feed.200", second, dt.datetime(2026, 4, 3, tzinfo=dt.timezone.utc), base + 1)
    query = jobs.archive_lines(spark, landing, out, ck, interval="1 second", max_lines=2)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    third = [_post("14"), _post("15"), _post("16")]
    _land(landing, "a/Feed.300", third, dt.datetime(2026, 4, 4, tzinfo=dt.timezone.utc), base + 2)
    jobs.archive_lines(spark, landing, out, ck, max_lines=2, catch_up=True)
    got = jobs.read_archive(spark, out).collect()
    assert Counter(r.line for r in got) == Counter(first + second + third)
    assert max(Counter(r.archive_file for r in got).values()) <= 2


def test_first_arrivals_across_files_and_restarts(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    base = time.time() - 100
    _land(landing, "b/Feed.100", [_post("21"), _post("22"), _post("21")], dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc), base)
    _land(landing, "b/Feed.200", [_post("22"), _post("23")], dt.datetime(2026, 4, 3, tzinfo=dt.timezone.utc), base + 1)
    jobs.dedupe_landing(spark, landing, out, ck)
    _land(landing, "b/Feed.300", [_post("23"), "[1]", _post("24"), _post("24")], dt.datetime(2026, 4, 4, tzinfo=dt.timezone.utc), base + 2)
    jobs.dedupe_landing(spark, landing, out, ck)
    jobs.dedupe_landing(spark, landing, out, ck)
    got = sorted((r.id_str, r.file_name, r.line_no) for r in jobs.read_first_arrivals(spark, out).collect())
    assert got == [("21", "b/Feed.100", 1), ("22", "b/Feed.100", 2), ("23", "b/Feed.200", 2), ("24", "b/Feed.300", 3)]


def test_cleaning_stream_quarantines_and_survives_restart(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    base = time.time() - 100
    _land(landing, "c/Feed.100", [_post("31", "RT @amy: Birdie #Golf 18"), "{broken"], dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc), base)
    jobs.clean_landing(spark, landing, out, ck, ["the"])
    _land(landing, "c/Feed.200", ['{"id_str": "32"}'], dt.datetime(2026, 4, 3, tzinfo=dt.timezone.utc), base + 1)
    jobs.clean_landing(spark, landing, out, ck, ["the"])
    jobs.clean_landing(spark, landing, out, ck, ["the"])
    cleaned = [(r.id, r.time_stamp, r.tweet) for r in jobs.read_cleaned(spark, out).collect()]
    assert cleaned == [("31", "02-04-2026-10:53", "birdie golf")]
    bad = sorted((r.file_name, r.line_no, r.reason) for r in jobs.read_quarantine(spark, out).collect())
    assert bad == [("c/Feed.100", 2, "malformed"), ("c/Feed.200", 1, "missing_created_at")]


def test_a_replayed_batch_counts_once(spark, tmp_path):
    out = str(tmp_path / "out")
    write = landing.batch_writer(out)
    assert landing.read_batches(spark, out, "n long").columns == ["n", "batch_id"]
    for batch, values in ((0, [1, 2]), (1, [3]), (1, [3]), (12, [])):
        write(spark.createDataFrame([(v,) for v in values], "n long"), batch)
    got = landing.read_batches(spark, out, "n long")
    assert sorted(tuple(r) for r in got.collect()) == [(1, 0), (2, 0), (3, 1)]
