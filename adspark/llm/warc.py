"""Web archives in the WARC format: writing captured pages, reading records and assembling captures.

A capture is three records: the request, the response and metadata. The last two
kinds of companions name the response in ``WARC-Concurrent-To``. A page whose
payload an earlier page already has is stored as a ``revisit`` without payload.

Archives are gzip-compressed text tables whose line separator is the end of a
record, so Spark's own commit protocol decides which files count. A gzip file is
read by one task in order, one record in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.storage import table
from adspark.session import scratch_dir

END = "\r\n\r\n"
#: Where the reader cuts the text. A payload may hold it too; lengths tell which cuts are real.
CUT = "\nWARC/1."
BATCH_BYTES = 8 << 20
PRIMARY = ("response", "revisit", "resource")
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = ("type", "record_id", "concurrent_to", "refers_to", "target_uri", "payload_digest")
HEADERS = ("warc-type", "warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-payload-digest")
RECORD = ", ".join(f"{f} string" for f in FIELDS) + ", block binary"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column: 20 bits, or five hex digits, make four characters."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column | str, record: Column, url: Column, block: Column, media: str, *more: Column) -> Column:
    """One record without its end; each of ``more`` is a whole header line or null."""
    stamp = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    lines = [
        F.lit("WARC/1.1"), line("WARC-Type", F.lit(kind) if isinstance(kind, str) else kind), line("WARC-Record-ID", record),
        line("WARC-Date", stamp), line("WARC-Target-URI", url), *more, F.lit(f"Content-Type: {media}"),
        line("Content-Length", F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_pages(pages: DataFrame, path: str, least: int = 0) -> None:
    """Write each page (page_id, url, html) as one capture to new archives under ``path``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    smallest page_id is the response and the others revisit it. A null html is an
    empty payload; a null url becomes the record's own name; a url with spaces or
    control characters is percent-encoded. Pages without a page_id are left out,
    as nothing could refer to them. An empty table gives an archive without records.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.filter("page_id IS NOT NULL").select("page_id", "url", html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"))
    large = F.octet_length("html") >= least
    # Only payloads that repeat need a partner, so most rows find none and copies carry no skew of their own.
    firsts = rows.filter(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    rows = rows.join(firsts.select("digest", "first"), "digest", "left")
    name = lambda page, part="": F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(f"{part}>"))
    own = name(F.col("page_id"))
    url = F.coalesce(F.when(F.col("url").rlike(r"[\x00-\x20\x7F]"), F.url_encode("url")).otherwise(F.col("url")), F.expr("concat('urn:page:', page_id)"))
    repeats = large & (F.col("first") < F.col("page_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(END))
    beside = F.concat(F.lit("WARC-Concurrent-To: "), own)
    response = _record(
        F.when(repeats, "revisit").otherwise("response"), own, url, F.concat(http, F.when(repeats, "").otherwise(F.col("html"))),
        "application/http; msgtype=response", F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(repeats, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first")), F.lit(f"\r\nWARC-Profile: {IDENTICAL}"))),
    )
    request = _record("request", name(F.col("page_id"), ":request"), url, F.concat(F.lit("GET "), url, F.lit(f" HTTP/1.1{END}")), "application/http; msgtype=request", beside)
    metadata = _record("metadata", name(F.col("page_id"), ":metadata"), url, F.expr("concat('page: ', page_id, '\r\n')"), "application/warc-fields", beside)
    whole = rows.select(F.concat(request, F.lit(END), response, F.lit(END), metadata).alias("value"))
    whole.write.option("lineSep", END).option("compression", "gzip").text(path)


class Reader:
    """Puts the pieces of one archive together again, piece by piece."""

    def __init__(self):
        self.held, self.missing = [], 0

    def add(self, piece: bytes) -> tuple | None:
        """The record that ``piece`` completes, if any. A piece without a whole header is no record."""
        self.missing -= len(piece) + (len(CUT) if self.held else 0)
        self.held.append(piece)
        if self.missing > 0:
            return None
        head, found, block = CUT.encode().join(self.held).partition(END.encode())
        lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
        headers = {k.strip().lower(): v.strip() for k, _, v in lines}
        size = int(headers.get("content-length", 0))
        self.missing = size - len(block)
        if found and self.missing > 0:  # the payload holds the cut: its rest comes with the next pieces
            return None
        self.held, self.missing = [], 0
        return (*map(headers.get, HEADERS), block[:size]) if found and "warc-type" in headers else None


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader, file, found, size = Reader(), None, [], 0
    names = [*FIELDS, "block"]
    types = [pa.string()] * len(FIELDS) + [pa.binary()]
    pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
    for batch in batches:
        for name, piece in zip(batch["file"], batch["piece"]):
            if name.as_py() != file:
                reader, file = Reader(), name.as_py()
            record = reader.add(piece.as_py())
            if record:
                found.append(record)
                size += len(record[-1])
                if size > BATCH_BYTES or len(found) == 10_000:
                    yield pack()
                    found, size = [], 0
    if found:
        yield pack()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed archives under ``path``: its main headers and its block.

    Records are told apart by their lengths, so a payload may itself hold records.
    """
    pieces = spark.read.option("lineSep", CUT).text(path)
    return pieces.select(F.input_file_name().alias("file"), F.col("value").cast("binary").alias("piece")).mapInArrow(_records, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per response, revisit or resource with the requests and metadata concurrent to it.

    Columns: record_id, type, target_uri, refers_to, payload_digest, http (header
    text), payload, and the arrays ``requests`` and ``metadata`` of block texts.
    A response that nothing refers to has empty arrays; where record ids repeat,
    every row gets all companions; companions of no response give no row.
    """
    beside = records.filter(~F.col("type").isin(*PRIMARY) & F.col("concurrent_to").isNotNull())
    texts = lambda kind: F.sort_array(F.collect_list(F.when(F.col("type") == kind, F.col("block").cast("string")))).alias(kind)
    beside = beside.groupBy(F.col("concurrent_to").alias("record_id")).agg(texts("request"), texts("metadata"))
    main = records.filter(F.col("type").isin(*PRIMARY)).drop("concurrent_to")
    # Blocks with a message have a header, an empty line and the payload; a resource is all payload.
    start = F.when(F.col("type") == "resource", F.lit(0)).otherwise(F.expr("position(X'0D0A0D0A', block)"))
    start = F.when(start > 0, start + 3).otherwise(F.lit(0))
    some = lambda name: F.coalesce(name, F.array().cast("array<string>"))
    return main.join(beside, "record_id", "left").withColumn("_start", start).select(
        "record_id", "type", "target_uri", "refers_to", "payload_digest",
        F.expr("cast(substring(block, 1, _start) AS string)").alias("http"), F.expr("substring(block, _start + 1)").alias("payload"),
        some(F.col("request")).alias("requests"), some(F.col("metadata")).alias("metadata"),
    )


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Size, digest, record type and original of every page, read back from newly written archives."""
    path = f"{scratch_dir(spark, 'archives')}/pages"
    write_pages(table(spark, base, "pages"), path)
    found = captures(read_records(spark, path))
    page = lambda name: F.regexp_extract(name, r"page:\s*(-?\d+)", 1).cast("long")
    stored = F.col("type") == "response"
    return found.select(
        page(F.element_at("metadata", 1)).alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.regexp_extract("http", r"Content-Length: (\d+)", 1)).cast("long").alias("payload_bytes"),
        F.when(stored, base32_sha1(F.col("payload"))).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(~stored, page(F.col("refers_to"))).alias("refers_to"),
    )
