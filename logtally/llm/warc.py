"""Web archives: write pages as WARC records, and read archives that may be damaged.

Each record is a gzip member of its own.  The reader checks every member (checksum,
lengths, digest of the block).  Where a check fails it goes on to the next place
where a member or a version line begins and a whole record can be read, so one
damaged record costs no other.  The bytes in between are reported as a gap.

Archives are opened by the tasks, through any file system that pyarrow knows: shared
folders, HDFS or an object store.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.bounds import small_or_shuffled
from logtally.llm.words import slices
from logtally.runtime import fresh_dir
from logtally.sources.tables import read_table

FILE_BYTES = 256 << 20
READ_BYTES = 4 << 20
BEGINNINGS = re.compile(rb"\x1f\x8b\x08|(?<=\n)WARC/1\.")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID = "urn:x-page:"
GAP = "gap"
MANDATORY = {"warc-type", "warc-record-id", "warc-date", "content-length"}


class Damaged(Exception):
    """No whole record stands at a place."""


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page: dict, date: str) -> bytes:
    """The WARC record of a page; one that refers to an equal page holds no payload."""
    payload = (page["html"] or "").encode()
    block = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{ID}{page['id']}>", "WARC-Date": date}
    if page["url"] is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
    if page["refers_to"] is None:
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit", "WARC-Profile": REVISIT, "WARC-Refers-To": f"<{ID}{page['refers_to']}>"
        }
    fields |= {
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for each page into archives under ``path``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  Of pages
    with the same payload, if it has ``least_bytes`` or more, the one with the smallest
    id is a response and the others are revisits of it.  Null html is an empty payload.
    Rows that share both id and payload are alike, and a null id counts as the largest.

    Returns the archives: ``path``, ``n_records`` and ``n_bytes``.  A task that is run
    again writes new archives, and only those of its last run are in that list.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = opened(path)
        store.create_dir(folder)
        out, name, count = None, "", 0

        def finished() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            return pa.record_batch({"path": [f"{path}/{name}"], "n_records": [count], "n_bytes": [size]})

        for batch in slices(batches, "html"):
            for page in batch.to_pylist():
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                out.write(zlib.compress(record(page, date), wbits=31))
                count += 1
                if out.tell() >= FILE_BYTES:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("same"), F.octet_length(payload).alias("size"))
    equal = pages.where(F.col("size") >= least_bytes).groupBy("same").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")
    )
    equal = small_or_shuffled(equal.where("n > 1 AND first IS NOT NULL").select("same", "first"))
    later = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = pages.join(equal, "same", "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("id"),
        "url",
        "html",
        later.cast("string").alias("refers_to"),
    )
    listed = fresh_dir(pages.sparkSession, "archives")
    rows.mapInArrow(write, "path string, n_records bigint, n_bytes bigint").write.parquet(listed)
    return pages.sparkSession.read.parquet(listed)


class Archive:
    """Bytes of an archive by position, read in large pieces."""

    def __init__(self, path: str):
        store, place = opened(path)
        self.file = store.open_input_file(place)
        self.size, self.start, self.data = self.file.size(), 0, b""

    def read(self, at: int, n: int) -> bytes:
        if at < self.start or min(at + n, self.size) > self.start + len(self.data):
            self.start, self.data = at, self.file.read_at(max(n, READ_BYTES), at)
        return self.data[at - self.start : at - self.start + n]

    def next_beginning(self, at: int) -> int:
        """The next position from ``at`` on where a member or version line may begin."""
        while at < self.size:
            # One byte before, so that a line break there is seen.
            piece = self.read(at - 1, READ_BYTES)
            found = BEGINNINGS.search(piece, 1)
            if found:
                return at - 1 + found.start()
            at += max(1, len(piece) - 8)
        return self.size


def fields_of(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def whole_record(archive: Archive, at: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields and block of the record at ``at``, and where the next one begins."""
    if archive.read(at, 2) == b"\x1f\x8b":
        member, pieces, place = zlib.decompressobj(wbits=31), [], at
        while not member.eof:
            piece = archive.read(place, 1 << 14)
            if not piece:
                raise Damaged("member ends early")
            try:
                pieces.append(member.decompress(piece))
            except zlib.error as error:
                raise Damaged(str(error)) from error
            place += len(piece)
        data, after = b"".join(pieces), place - len(member.unused_data)
        end = data.find(b"\r\n\r\n")
    else:
        size = 1 << 14
        while (end := (data := archive.read(at, size)).find(b"\r\n\r\n")) < 0 and at + size < archive.size and size < 1 << 20:
            size *= 2
        after = None
    if not data.startswith(b"WARC/1.") or end < 0:
        raise Damaged("no header")
    fields = fields_of(data[:end])
    missing = MANDATORY - fields.keys()
    if missing:
        raise Damaged(f"no {min(missing)}")
    if not re.fullmatch("[0-9]{1,15}", fields["content-length"]):
        raise Damaged("no length")
    stop = end + 4 + int(fields["content-length"])
    if after is None:
        if at + stop + 4 > archive.size:
            raise Damaged("record ends early")
        data, after = archive.read(at, stop + 4), at + stop + 4
    if data[stop:] != b"\r\n\r\n":
        raise Damaged("wrong length")
    block, stated = data[end + 4 : stop], fields.get("warc-block-digest", "")
    if stated.startswith("sha1:") and stated[5:] != digest(block):
        raise Damaged("wrong digest")
    return fields, block, after


def salvaged(path: str) -> Iterator[dict]:
    """All whole records of an archive and the gaps between them, in order."""
    archive = Archive(path)
    at, lost, reason = 0, None, None
    while at < archive.size:
        try:
            fields, block, after = whole_record(archive, at)
        except Damaged as error:
            if lost is None:
                lost, reason = at, str(error)
            at = archive.next_beginning(at + 1)
            continue
        if lost is not None:
            yield {"type": GAP, "start": lost, "length": at - lost, "reason": reason}
            lost = None
        http, _, payload = block.partition(b"\r\n\r\n")
        kind = fields["warc-type"]
        row = {
            "type": kind, "start": at, "length": after - at, "url": fields.get("warc-target-uri"),
            "record_id": fields["warc-record-id"].strip("<>"),
        }
        if kind == "response":
            row |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest(payload)}
        elif kind == "revisit":
            size = fields_of(http).get("content-length", "")
            row |= {
                "payload_bytes": int(size) if re.fullmatch("[0-9]{1,15}", size) else None,
                "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                "refers_to": fields.get("warc-refers-to", "").strip("<>"),
            }
        yield row
        at = after
    if lost is not None:
        yield {"type": GAP, "start": lost, "length": archive.size - lost, "reason": reason}


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records of the archives named in ``path``, plain or compressed by record.

    Returns ``path``, ``type``, ``start`` and ``length`` in bytes, ``record_id``, ``url``,
    ``payload_bytes``, ``payload_digest``, ``refers_to``, ``reason`` and, if asked for,
    ``payload``.  Bytes that belong to no whole record have a row of type ``gap`` with
    the reason.  An empty archive has no rows, and null paths are left out.
    """
    schema = (
        "path string, type string, start bigint, length bigint, record_id string, url string, payload_bytes bigint, "
        "payload_digest string, refers_to string, reason string" + ", payload binary" * with_payload
    )
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    columns = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows, size = [], 0
            for row in salvaged(path):
                rows.append({"path": path} | row)
                size += 200 + len(row.get("payload", b"")) * with_payload
                if size > READ_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, columns)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, columns)

    paths = archives.where("path IS NOT NULL").select("path")
    # A task for each archive; dealt by number, as Spark would merge so few short rows into one task.
    return paths.repartition(max(1, paths.count())).mapInArrow(read, schema)


def run_page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives and describe the records that these hold."""
    archives = write_archives(read_table(spark, root, "pages"), fresh_dir(spark, "warc"))
    records = read_archives(archives, with_payload=False).where(F.col("type") != GAP)

    def page(name: str):
        return F.substring_index(name, ":", -1).try_cast("bigint")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )
