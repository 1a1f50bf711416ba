"""Web archives: WARC records in ZIP packages, read in place.

A package is a ZIP file with two stored (uncompressed) members: the records,
each compressed on its own, and an index of their offsets.  The reader parses
the ZIP directory, with its 64-bit form, finds both members and reads single
records by their byte range, so nothing is unpacked.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import persist, shared_folder

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
PACKAGES_A_TASK = 4
PACKAGE_BYTES = 32 << 20   # payload after which a task starts its next package
LEAST_REVISIT = 100        # bytes from which an equal payload is stored once


def read_directory(file) -> dict[str, tuple[int, int]]:
    """Offset and size of the data of every stored member of a ZIP file."""
    size = file.size()
    tail = file.read_at(min(size, 65_557), size - min(size, 65_557))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    entries, length, at = struct.unpack("<HII", tail[end + 10:end + 20])
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        record = file.read_at(56, struct.unpack("<Q", tail[end - 12:end - 4])[0])
        entries, length, at = struct.unpack("<QQQ", record[32:56])
    directory, members, here = file.read_at(length, at), {}, 0
    for _ in range(entries):
        method, = struct.unpack("<H", directory[here + 10:here + 12])
        packed, full, name, extra, comment = struct.unpack("<IIHHH", directory[here + 20:here + 34])
        start, = struct.unpack("<I", directory[here + 42:here + 46])
        fields, wide = directory[here + 46 + name:here + 46 + name + extra], b""
        while len(fields) >= 4:
            kind, n = struct.unpack("<HH", fields[:4])
            wide, fields = (fields[4:4 + n] if kind == 1 else wide), fields[4 + n:]
        values = []
        for value in (full, packed, start):  # those that don't fit 32 bits follow in this order
            if value == 0xFFFFFFFF:
                value, wide = struct.unpack("<Q", wide[:8])[0], wide[8:]
            values.append(value)
        if method == 0:
            local = file.read_at(30, values[2])
            members[directory[here + 46:here + 46 + name].decode()] = (values[2] + 30 + sum(struct.unpack("<HH", local[26:30])), values[1])
        here += 46 + name + extra + comment
    return members


def _record(page: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    address = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: {digest}"]
    if first is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write a record for every row and return the packages' ``path`` and
    ``records``.

    Of equal payloads of at least LEAST_REVISIT bytes the row with the smallest
    id is kept whole, the others refer to it.  A null payload is empty.  Rows
    without an id are always whole.  The list is stored before it is returned,
    so it names each record once even if tasks ran again; packages of failed
    attempts stay in the folder, unnamed.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    digests = rows.where(F.octet_length("payload") >= LEAST_REVISIT).select("id", F.sha2("payload", 256).alias("digest")).where("id is not null")
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    revisits = persist(digests.join(firsts.select("digest", "first"), "digest").where("id > first").select("id", "digest", "first").distinct(), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, index, payloads = io.BytesIO(), [], 0

        def package():
            place, base = fs.FileSystem.from_uri(folder)
            place.create_dir(base, recursive=True)
            path = f"{uuid.uuid4().hex}.wacz"
            with place.open_output_stream(f"{base}/{path}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                package.writestr(RECORDS, records.getvalue())
                package.writestr(INDEX, "".join(f"{at} {n}\n" for at, n in index))
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{path}"]), pa.array([len(index)])], names=["path", "records"])

        for batch in batches:
            for page, url, payload, first in zip(*(column for column in batch.columns)):
                payload = payload.as_py().encode("utf-8", "replace")
                packed = gzip.compress(_record(page.as_py(), url.as_py(), payload, first.as_py()), 1, mtime=0)
                index.append((records.tell(), len(packed)))
                records.write(packed)
                payloads += len(payload)
                if payloads >= PACKAGE_BYTES:
                    yield package()
                    records, index, payloads = io.BytesIO(), [], 0
        if index:
            yield package()

    digest = F.when(F.octet_length("payload") >= LEAST_REVISIT, F.sha2("payload", 256))
    marked = rows.withColumn("digest", digest).join(revisits, ["id", "digest"], "left").select("id", "url", "payload", "first")
    return persist(marked.mapInArrow(write, "path string, records long"), "packages")


def read_archives(packages: DataFrame) -> DataFrame:
    """Per record of the packages in column ``path``: ``page_id``, ``url``,
    ``payload`` (null for revisits), ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``.

    A payload that doesn't match its digest, or a record that doesn't match
    the index, fails the job."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                place, name = fs.FileSystem.from_uri(path)
                with place.open_input_file(name) as file:
                    members = read_directory(file)
                    (data, _), (index, size) = members[RECORDS], members[INDEX]
                    places = [tuple(map(int, line.split())) for line in file.read_at(size, index).decode().splitlines()]
                    for at in range(0, len(places), 500):
                        out = [_parse(gzip.decompress(file.read_at(n, data + start))) for start, n in places[at:at + 500]]
                        yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    # a count of its own, as the few paths would otherwise be merged into one task
    tasks = max(packages.sparkSession.sparkContext.defaultParallelism, packages.count() // PACKAGES_A_TASK)
    spread = packages.select("path").repartition(tasks, "path")
    return spread.mapInArrow(read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, first = (fields.get(name, "<urn:page:>")[10:-1] for name in ("WARC-Record-ID", "WARC-Refers-To"))
    whole = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if whole and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload of page {page}")
    return {
        "page_id": int(page) if page else None, "url": fields["WARC-Target-URI"], "payload": payload if whole else None, "payload_bytes": int(_fields(http)["Content-Length"]),
        "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": int(first) if first else None,
    }


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write the pages to packages in the shared folder and read them back."""
    return read_archives(write_archives(pages, shared_folder(pages.sparkSession, "archives")))
