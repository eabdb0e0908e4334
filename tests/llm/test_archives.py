"""Web archives against a plain definition, on pages made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from adspark.llm import warc

#: Made up: a page that quotes a whole record of the archive format.
QUOTED = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n\r\n"
HTML = [None, "", QUOTED, "<p>é</p>", "<p>é</p>", "\r\n\r\n", "\nWARC/1.", "<p>é</p>", "x" * 300_000, "ends\r\n", QUOTED]


def pages(spark, html=HTML):
    rows = [(100 - i, None if i % 4 == 0 else f"http://site/{i} a\r\nb", h, "clash") for i, h in enumerate(html)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


def plain(html, least=0):
    texts = {100 - i: (h or "").encode() for i, h in enumerate(html)}
    first = {}
    for page in sorted(texts):
        first.setdefault(texts[page], page)
    return {p: (t, first[t] if len(t) >= least and first[t] != p else None) for p, t in texts.items()}


def page_of(name):
    return name and int(name.split(":")[2].rstrip(">"))


def test_captures_come_back(spark, scratch):
    for least in (0, 5):
        path = os.path.join(scratch, f"archives-{least}")
        warc.write_pages(pages(spark).repartition(3), path, least)
        want, got = plain(HTML, least), warc.captures(warc.read_records(spark, path)).collect()
        assert len(got) == len(want)
        for row in got:
            payload, first = want[page_of(row["record_id"])]
            assert page_of(row["refers_to"]) == first and row["type"] == ("revisit" if first else "response")
            assert bytes(row["payload"]) == (b"" if first else payload) and f"Content-Length: {len(payload)}\r\n" in row["http"]
            assert row["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert len(row["requests"]) == len(row["metadata"]) == 1 and row["requests"][0].startswith("GET ")


def test_archives_hold_plain_records(spark, scratch):
    path = os.path.join(scratch, "archives")
    warc.write_pages(pages(spark, ["<p>one</p>"]), path)
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in Path(path).glob("*.gz"))
    assert whole.startswith(b"WARC/1.1\r\n") and whole.endswith(b"\r\n\r\n") and whole.count(b"WARC-Record-ID: ") == 3


def test_repeated_and_missing_pages(spark, scratch):
    rows = pages(spark, ["a", "b"])
    path = os.path.join(scratch, "archives")
    warc.write_pages(rows.union(rows).union(rows.limit(1).withColumn("page_id", F.lit(None).cast("long"))), path)
    found = Counter(page_of(r["record_id"]) for r in warc.captures(warc.read_records(spark, path)).collect())
    assert found == {100: 2, 99: 2}
    nothing = os.path.join(scratch, "nothing")
    warc.write_pages(rows.limit(0), nothing)
    assert warc.captures(warc.read_records(spark, nothing)).count() == 0


def test_records_without_partners(spark):
    rows = [("metadata", "<m>", "<none>", None), ("resource", "<r>", None, b"all payload"), ("request", "<q>", None, b"GET /")]
    records = spark.createDataFrame([(t, i, c, None, None, None, b) for t, i, c, b in rows], warc.RECORD)
    only = warc.captures(records).collect()
    assert [(r["record_id"], bytes(r["payload"]), r["requests"], r["metadata"]) for r in only] == [("<r>", b"all payload", [], [])]
