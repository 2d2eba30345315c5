"""Web pages as WARC records in ZIP packages, read back by byte ranges.

A package is a ZIP file whose members are stored, not compressed: an archive
(``archive/data.warc.gz``, each record compressed by itself) and an index of
record offsets (``indexes/index.cdxj``).  Since members are stored, a record
lies at a known place of the package itself.  The reader parses the ZIP
directory, finds both members, and reads just the ranges it needs; nothing is
extracted.  Packages may be in any file system that ``pyarrow.fs`` knows.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payloads from this size on are stored once; equal ones refer to the stored record.
LEAST_SHARED = 1000
#: Bytes of records that one range read covers at most, if they are more than one.
RANGE = 8 << 20
#: Range reads of one task, once every core has some.
RANGES = 16
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or local path, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def record(fields: dict[str, str], block: bytes) -> bytes:
    """One WARC record."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A page as response record, or as revisit if its payload is that of page ``original``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    name = lambda n: f"<urn:page:{'' if n is None else n}>"
    fields = {"WARC-Type": "response", "WARC-Record-ID": name(page_id), "WARC-Date": date,
              "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
              "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
              "Content-Type": "application/http; msgtype=response"}
    if original is None:
        return record(fields, http.encode() + payload)
    return record(fields | {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": name(original)},
                  http.encode())


def write_packages(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as one package per task; returns path and records of each.

    Of equal payloads of ``LEAST_SHARED`` bytes or more, the page with the
    largest page_id is stored, and the others refer to it.  A null html is an
    empty payload, a null url an empty one.  Pages that repeat that page_id
    too are stored each, and pages without page_id never stand for others.
    A package counts only if it is in the returned table: a task that is
    repeated leaves the package of its lost attempt behind.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    bodies = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = bodies.where(F.octet_length("payload") >= LEAST_SHARED).select("page_id", F.sha1("payload").alias("sha1"))
    originals = materialize(digests.groupBy("sha1").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                            .where("n > 1").drop("n"))
    # Smaller pages match no digest; keys of their own keep them from meeting in one task.
    key = F.when(F.octet_length("payload") >= LEAST_SHARED, F.sha1("payload")).otherwise(
        F.concat(F.lit("small "), F.coalesce(F.xxhash64("page_id", "url"), F.lit(0)).cast("string")))
    told = (bodies.withColumn("sha1", key)
            .join(originals, "sha1", "left")
            .select("page_id", "url", "payload",
                    F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("original")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if len(b))
        if (first := next(batches, None)) is None:
            return
        store, inside = file_system(folder)
        store.create_dir(inside, recursive=True)
        name, lines = f"pages-{uuid.uuid4().hex}.zip", []
        with store.open_output_stream(f"{inside}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            offset = 0
            with package.open(ARCHIVE, "w", force_zip64=True) as member:
                while first is not None:
                    for page in zip(*(first[c] for c in ("page_id", "url", "payload", "original"))):
                        data = page_record(*(x.as_py() for x in page), stamp)
                        packed = zlib.compress(data, 1, 31)
                        member.write(packed)
                        lines.append(json.dumps({"offset": offset, "length": len(packed)}))
                        offset += len(packed)
                    first = next(batches, None)
            with package.open(INDEX, "w", force_zip64=True) as member:
                member.write("\n".join(lines).encode())
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder.rstrip('/')}/{name}"]), pa.array([len(lines)])],
                                         names=["path", "records"])

    return materialize(told.mapInArrow(rows, "path string, records bigint"))


def stored_members(read_at, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member's data; ``read_at(offset, length)`` reads the package.

    Sizes and offsets of 4 GiB and more stand in the ZIP64 records.
    """
    tail_at = max(0, size - 65557)
    tail = read_at(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    length, start = struct.unpack_from("<2L", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        length, start = struct.unpack_from("<2Q", read_at(at, 56), 40)
    directory, members, at = read_at(start, length), {}, 0
    while directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        sizes = struct.unpack_from("<2L", directory, at + 20)
        name_size, extra_size, comment_size = struct.unpack_from("<3H", directory, at + 28)
        header, = struct.unpack_from("<L", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        values = [sizes[1], sizes[0], header]
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:  # holds, in this order, the values that did not fit
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                values = [next(wide) if v == 0xFFFFFFFF else v for v in values]
            extra = extra[4 + n:]
        if method == 0:
            local = read_at(values[2], 30)
            members[name] = (values[2] + 30 + sum(struct.unpack_from("<2H", local, 26)), values[0])
        at += 46 + name_size + extra_size + comment_size
    return members


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (lower-case names; those of an HTTP block prefixed with "http ") and payload."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"(?m)^([^:\r\n]+): ?([^\r\n]*)", head.decode()))
    fields = {name.lower(): value for name, value in fields.items()}
    block = block[:int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        fields |= {f"http {k.lower()}": v for k, v in re.findall(r"(?m)^([^:\r\n]+): ?([^\r\n]*)", head.decode("latin-1"))}
    return fields, block


def record_ranges(packages: DataFrame) -> DataFrame:
    """Where the records of ``packages`` (path) lie: path, offset in the package, and lengths of neighbours."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for b in batches for p in b["path"]):
            store, inside = file_system(path)
            with store.open_input_file(inside) as package:
                members = stored_members(lambda at, n: package.read_at(n, at), package.size())
                archive, (at, size) = members[ARCHIVE][0], members[INDEX]
                entries = [json.loads(line) for line in package.read_at(size, at).splitlines()]
            ranges, lengths = [], []
            for entry in entries:
                if not lengths or sum(lengths) + entry["length"] > RANGE or len(lengths) == 1000:
                    lengths = []
                    ranges.append({"path": path, "offset": archive + entry["offset"], "lengths": lengths})
                lengths.append(entry["length"])
            yield pa.RecordBatch.from_pylist(ranges, schema=pa.schema(
                [("path", pa.string()), ("offset", pa.int64()), ("lengths", pa.list_(pa.int64()))]))

    return packages.select("path").mapInArrow(rows, "path string, offset bigint, lengths array<bigint>")


def read_packages(packages: DataFrame) -> DataFrame:
    """The records of ``packages`` (path), whichever task wrote them.

    Returns page_id, url, record_type, refers_to (the page_id whose record has
    the payload), payload_bytes and payload_digest (hex SHA-1) of the full
    payload, and payload (null for revisits).
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])
    number = lambda name: int(n[0]) if (n := re.findall(r"-?\d+", name)) else None

    def page(data: bytes) -> dict:
        fields, payload = parse_record(zlib.decompress(data, 31))
        revisit = fields["warc-type"] == "revisit"
        told = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        if not revisit and told != hashlib.sha1(payload).hexdigest():
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        return {"page_id": number(fields["warc-record-id"]), "url": fields["warc-target-uri"],
                "record_type": fields["warc-type"], "refers_to": number(fields.get("warc-refers-to", "")),
                "payload_bytes": int(fields["http content-length"]) if revisit else len(payload),
                "payload_digest": told, "payload": None if revisit else payload}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for b in batches for row in b.to_pylist()):
            store, inside = file_system(part["path"])
            with store.open_input_file(inside) as package:
                data = memoryview(package.read_at(sum(part["lengths"]), part["offset"]))
            pages, at = [], 0
            for length in part["lengths"]:
                pages.append(page(data[at:at + length]))
                at += length
            yield pa.RecordBatch.from_pylist(pages, schema=schema)

    # The rows are small and what they point at is large, so their number decides how many tasks read it.
    ranges = materialize(record_ranges(packages))
    count = ranges.count()
    tasks = max(1, count // RANGES, min(count, packages.sparkSession.sparkContext.defaultParallelism))
    return (ranges.repartition(tasks, "path", "offset").mapInArrow(
        rows, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
              "payload_digest string, payload binary"))
