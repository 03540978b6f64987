"""Web archives in ZIP packages: written by Spark tasks, read back by range.

A package holds one archive (archive/data.warc.gz, each record compressed on
its own) and its index (indexes/index.jsonl), both stored as they are. The
reader finds the members through the central directory, ZIP64 fields included,
and then fetches each record by its offset; nothing is unpacked to disk."""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficpulse.llm.common import stored

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Payloads from this size on are stored once.
LEAST_REVISIT = 1000
#: Bytes of payload after which a task starts the next package.
PACKAGE_BYTES = 256_000_000
#: Tasks that read packages, at most; beyond that each reads several.
MOST_TASKS = 10_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path that every executor can reach, and the path on it."""
    return fs.FileSystem.from_uri(path if re.match(r"[a-z0-9]+:", path) else f"file://{path}")


def warc_record(page: dict, date: str) -> bytes:
    """One compressed record; a revisit has no payload of its own."""
    body = b"" if page["record_type"] == "revisit" else page["payload"]
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(page['page_id']))}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"] or ""),
        "WARC-Payload-Digest": f"sha1:{page['payload_digest']}",
        "X-Page-ID": "" if page["page_id"] is None else str(page["page_id"]),
        "X-Payload-Length": str(page["payload_bytes"]),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(body)),
    }
    if page["record_type"] == "revisit":
        fields |= {"WARC-Profile": PROFILE, "X-Refers-To-Page": str(page["refers_to"])}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", compresslevel=3, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one compressed record."""
    raw = zlib.decompress(data, 31)
    end = raw.index(b"\r\n\r\n")
    version, *lines = raw[:end].decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines)
    return fields, raw[end + 4 : end + 4 + int(fields["Content-Length"])]


def zip_members(read, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member's data.

    ``read(offset, length)`` fetches a range of the package of ``size`` bytes.
    Compressed members are left out, as no range of them can be read."""
    tail_at = max(0, size - 66_000)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no central directory")
    entries, length, at = struct.unpack("<HII", tail[end + 10 : end + 20])
    if 0xFFFF == entries or 0xFFFFFFFF in (length, at):
        locator = read(tail_at + end - 20, 20)
        if locator[:4] != b"PK\6\7":
            raise ValueError("no ZIP64 locator")
        wide = read(struct.unpack("<Q", locator[8:16])[0], 56)
        entries, length, at = struct.unpack("<QQQ", wide[32:56])
    directory, place, members = read(at, length), 0, {}
    for _ in range(entries):
        method, packed, full, names, extras, notes, start = struct.unpack("<10xH8xIIHHH8xI", directory[place : place + 46])
        name = directory[place + 46 : place + 46 + names].decode()
        extra = directory[place + 46 + names : place + 46 + names + extras]
        place += 46 + names + extras + notes
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # holds, in this order, the values that don't fit their fields
                values = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                start = next(values) if start == 0xFFFFFFFF else start
            extra = extra[4 + n :]
        if method == 0:
            names, extras = struct.unpack("<26xHH", read(start, 30))
            members[name] = (start + 30 + names + extras, packed)
    return members


def describe_pages(pages: DataFrame) -> DataFrame:
    """Pages with payload, digest, record_type and refers_to.

    Among equal payloads of LEAST_REVISIT bytes or more the page with the
    largest page_id is the response (rows that repeat it as well) and the
    others, null ids among them, revisit it; if all ids are null, all are responses."""
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    described = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"))
    large = described.where(F.col("payload_bytes") >= LEAST_REVISIT)
    # Only payloads that occur twice or more have an entry; digests are narrow.
    repeated = large.groupBy("payload_digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1 and latest is not null")
    latest = stored(repeated.drop("n"), "repeated-payloads")
    revisit = F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest"))
    return described.join(latest, "payload_digest", "left").select(
        "page_id", "url", "payload_bytes", "payload_digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("latest")).alias("refers_to"),
        F.when(revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )


def write_packages(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write every page (page_id, url, html) to packages in ``folder``.

    Returns one row per package: path and records. A package gets its name only
    in the returned rows, so what a lost or repeated task leaves behind is never
    read. A null page is written with an empty payload; an empty table gives no package."""
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def write(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        for first in rows:
            name = f"{uuid.uuid4().hex}.wacz"
            index, at, size, page = [], 0, 0, first
            with store.open_output_stream(f"{base}/{name}") as sink, zipfile.ZipFile(_Sink(sink), "w", zipfile.ZIP_STORED) as package:
                with package.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True) as archive:
                    while page is not None:
                        record = warc_record(page, date)
                        archive.write(record)
                        index.append(json.dumps({"page_id": page["page_id"], "offset": at, "length": len(record)}))
                        at, size = at + len(record), size + page["payload_bytes"]
                        page = next(rows, None) if size < PACKAGE_BYTES else None
                package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return describe_pages(pages).select(*names).mapInArrow(write, "path string, records long")


class _Sink:
    """A stream that can only be written onwards."""

    def __init__(self, stream):
        self.stream, self.at = stream, 0

    def write(self, data) -> int:
        self.stream.write(data)
        self.at += len(data)
        return len(data)

    def flush(self) -> None:
        self.stream.flush()


def read_package(path: str) -> Iterator[dict]:
    """The records of one package, fetched one by one by the offsets in its index."""
    store, name = open_store(path)
    with store.open_input_file(name) as package:

        def read(offset: int, length: int) -> bytes:
            package.seek(offset)
            return package.read(length)

        members = zip_members(read, package.size())
        start, _ = members[ARCHIVE]
        for line in read(*members[INDEX]).decode().splitlines():
            entry = json.loads(line)
            fields, payload = parse_record(read(start + entry["offset"], entry["length"]))
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"{path}: the payload at {entry['offset']} doesn't have its digest")
            yield {
                "page_id": int(fields["X-Page-ID"]) if fields["X-Page-ID"] else None,
                "url": fields["WARC-Target-URI"],
                "record_type": fields["WARC-Type"],
                "payload_bytes": int(fields["X-Payload-Length"]),
                "payload_digest": digest,
                "refers_to": int(fields["X-Refers-To-Page"]) if "X-Refers-To-Page" in fields else None,
                "payload": payload,
            }


def read_packages(spark: SparkSession, packages: DataFrame) -> DataFrame:
    """Every record of the packages in column ``path``, each package in one task.

    ``packages`` is a stored table, as it is read twice. Its rows are short, so
    Spark would give thousands of packages to one task; the number of tasks
    follows that of the packages instead."""
    names = [f.split()[0] for f in RECORDS.split(", ")]

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                for record in read_package(path):
                    rows.append(record)
                    if len(rows) == 256:
                        yield _batch(rows, names)
                        rows = []
                if rows:
                    yield _batch(rows, names)

    tasks = max(1, min(packages.count(), MOST_TASKS))
    return packages.select("path").repartition(tasks).mapInArrow(read, RECORDS)


def _batch(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names=names)
