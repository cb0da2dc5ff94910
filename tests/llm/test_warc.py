"""Archives written and read back, whole and damaged on purpose.

All pages here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from logtally.llm import warc
from logtally.runtime import fresh_dir

SCHEMA = "url STRING, page_id BIGINT, html STRING, type STRING, same INT"
PAGES = [
    ("http://a.example/1", 5, "<p>same</p>", "x", 1), ("http://a.example/2", 3, "<p>same</p>", "x", 1),
    ("http://a.example/3", 9, "<p>same</p>", "x", 1), ("http://a.example/ü n\r\nx: y", 4, "é日本" * 3, "x", 1),
    (None, 6, None, "x", 1), ("http://a.example/", 7, "", "x", 1), ("u", None, "<p>same</p>", "x", 1),
    ("http://a.example/long", 8, "WARC/1.1\r\nWARC-Type: response\r\n\r\n\n" * 300_000, "x", 1),
    ("http://a.example/only", None, "only", "x", 1), ("v", 10, "twice", "x", 1), ("v", 10, "twice", "x", 1),
]


@pytest.fixture(scope="module")
def archives(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA).repartition(3)
    return warc.write_archives(pages, fresh_dir(spark, "warc-test"))


def test_pages_come_back_with_their_payload(archives):
    rows = warc.read_archives(archives).collect()
    got = sorted(
        (r.record_id, r.payload_bytes, r.payload_digest, r.refers_to, r.type == "response" and r.payload.decode())
        for r in rows
    )
    expected = []
    for _, page, html, *_ in PAGES:
        payload = (html or "").encode()
        first = {"<p>same</p>": 3, "": 6}.get(html or "", page)
        name = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        later = page != first
        expected.append((
            f"urn:x-page:{'' if page is None else page}", len(payload), name,
            f"urn:x-page:{first}" if later else None, not later and payload.decode(),
        ))
    assert got == sorted(expected)
    assert archives.agg(F.sum("n_records")).first()[0] == len(PAGES)


def test_short_payloads_are_all_stored(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    found = warc.read_archives(warc.write_archives(pages, fresh_dir(spark, "warc-test"), least_bytes=8))
    assert {r.payload_bytes for r in found.where("type = 'revisit'").collect()} == {11}


def members(n: int) -> list[bytes]:
    pages = [{"id": i, "url": "u", "html": f"page {i} " * 50, "refers_to": None} for i in range(n)]
    return [warc.record(page, "2025-10-01T00:00:00Z") for page in pages]


@pytest.mark.parametrize("packed", [True, False])
def test_damage_costs_only_the_records_it_hits(spark, tmp_path, packed):
    parts = [gzip.compress(m) if packed else m for m in members(8)]
    starts = [sum(map(len, parts[:i])) for i in range(9)]
    data = bytearray(b"".join(parts))
    data[starts[1] + len(parts[1]) // 2] ^= 0x55  # inside record 1
    data[starts[4] : starts[4] + 12] = b"\0" * 12  # the beginning of record 4
    data[starts[5] + 40] ^= 0x55  # the header of record 5
    path = tmp_path / "damaged.warc"
    path.write_bytes(data[:-20])  # the end of record 7 is missing
    (tmp_path / "empty.warc").write_bytes(b"")
    names = [(str(path),), (str(tmp_path / "empty.warc"),), (None,)]
    rows = warc.read_archives(spark.createDataFrame(names, "path STRING")).collect()
    assert [r.record_id[-1] for r in rows if r.type != "gap"] == ["0", "2", "3", "6"]
    gaps = [(r.start, r.start + r.length) for r in rows if r.type == "gap"]
    assert gaps == [(starts[1], starts[2]), (starts[4], starts[6]), (starts[7], len(data) - 20)]
    assert all(r.reason for r in rows if r.type == "gap")


def test_an_empty_table_has_no_records(spark):
    archives = warc.write_archives(spark.createDataFrame([], SCHEMA), fresh_dir(spark, "warc-test"))
    assert warc.read_archives(archives).collect() == []
