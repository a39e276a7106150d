"""Web archives in ZIP packages: WARC records stored next to an index, read by range.

A package holds ``archive/data.warc.gz`` (one gzip member a record) and
``indexes/index.jsonl`` (offset and length of each record), both stored uncompressed. The
reader finds them through the ZIP's central directory, in its ZIP64 form if need be, and reads
single records without unpacking anything.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import columns_of, map_batches, saved
from ledgerline.session import fresh_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` (local, HDFS or an object store) and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that names the page whose response holds the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
               "WARC-Date": date, "WARC-Target-URI": re.sub(r"\s", "%20", url or f"urn:page:{page_id}"),
               "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(WARC headers, HTTP headers, payload) of a record."""
    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def member_ranges(file, size: int) -> dict[str, tuple[int, int]]:
    """(offset, length) of the data of each stored member of a ZIP file, read from its directory."""
    def at(offset: int, length: int) -> bytes:
        file.seek(offset)
        return file.read(length)

    tail_at = max(0, size - 65_557)  # an end record and the longest comment
    tail = at(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, offset = struct.unpack_from("<II", tail, end + 12)
    locator = at(tail_at + end - 20, 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        wide = at(struct.unpack_from("<Q", locator, 8)[0], 56)
        length, offset = struct.unpack_from("<QQ", wide, 40)
    directory, here, found = at(offset, length), 0, {}
    while here < len(directory):
        method, = struct.unpack_from("<H", directory, here + 10)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, here + 20)
        start, = struct.unpack_from("<I", directory, here + 42)
        name = directory[here + 46:here + 46 + n_name].decode()
        extra = directory[here + 46 + n_name:here + 46 + n_name + n_extra]
        while len(extra) >= 4:  # the ZIP64 field holds, in this order, those values that did not fit
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                start = next(wide) if start == 0xFFFFFFFF else start
            extra = extra[4 + n:]
        if method == 0:
            local = at(start, 30)
            found[name] = (start + 30 + sum(struct.unpack_from("<HH", local, 26)), packed)
        here += 46 + n_name + n_extra + n_comment
    return found


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html, refers_to) rows as one package a partition; returns (path, records).

    A repeated task writes a package of its own; only those listed in the result count.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[dict]) -> Iterator[dict]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        path, index, offset = f"{base}/pages-{uuid.uuid4().hex}.zip", io.BytesIO(), 0
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                for batch in batches:
                    for page_id, url, html, refers_to in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                        payload = (html or "").encode("utf-8", "surrogatepass")
                        record = gzip.compress(warc_record(page_id, url, payload, refers_to, date), 1, mtime=0)
                        member.write(record)
                        index.write(json.dumps({"page_id": page_id, "offset": offset, "length": len(record)}).encode() + b"\n")
                        offset += len(record)
            package.writestr(INDEX, index.getvalue())
        yield {"path": [path], "records": [index.getvalue().count(b"\n")]}

    return saved(map_batches(pages.select("page_id", "url", "html", "refers_to"), write, "path string, records long"), "archive-list")


def read_archives(packages: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed packages: page_id, url, payload_bytes, payload_digest, record_type,
    refers_to and the payload (null for revisits). A payload that does not fit its digest is an error."""
    def read(batches: Iterator[dict]) -> Iterator[dict]:
        store, _ = open_store(folder)
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        number = lambda uri: int(uri.strip("<>").rpartition(":")[2]) if uri and not uri.endswith(":None>") else None
        for batch in batches:
            for path in batch["path"]:
                rows = []
                with store.open_input_file(path) as file:
                    members = member_ranges(file, file.size())
                    file.seek(members[INDEX][0])
                    for line in file.read(members[INDEX][1]).splitlines():
                        entry = json.loads(line)
                        file.seek(members[RECORDS][0] + entry["offset"])
                        warc, http, payload = parse_record(gzip.decompress(file.read(entry["length"])))
                        kind, digest = warc["WARC-Type"], warc["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and payload_digest(payload) != digest:
                            raise ValueError(f"damaged payload of {warc['WARC-Record-ID']} in {path}")
                        rows.append((number(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], int(http["Content-Length"]), digest, kind,
                                     number(warc.get("WARC-Refers-To")), payload if kind == "response" else None))
                        if len(rows) == 500:
                            yield columns_of(rows, names)
                            rows = []
                yield columns_of(rows, names)

    return map_batches(packages.select("path"), read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                                      "record_type string, refers_to long, payload binary")


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive (page_id, url, html) rows and read the archives back.

    Of pages with the same payload of at least ``least_bytes`` bytes the one with the largest
    page_id is stored, the others refer to it; a null html is an empty payload. Rows that repeat
    a page_id and its payload are all stored, and so are pages without a page_id.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("payload_hash"))
    stored = hashed.groupBy("payload_hash").agg(F.max("page_id").alias("stored"))
    refers_to = F.when((F.octet_length(payload) >= least_bytes) & (F.col("page_id") < F.col("stored")), F.col("stored"))
    folder = fresh_dir(pages.sparkSession, "archives")
    return read_archives(write_archives(hashed.join(stored, "payload_hash").withColumn("refers_to", refers_to), folder), folder)
