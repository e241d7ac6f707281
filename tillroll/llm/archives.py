"""Web archives: WARC records packed into ZIP files that are read in place.

A package is a ZIP file whose members are stored, not compressed: ``archive/data.warc.gz`` with one gzip
member per record, and ``indexes/index.cdxj`` with the place of each.  A reader finds both through the
ZIP directory (that of ZIP64 for large packages) and fetches single records by range; nothing is unpacked.

Pages of equal content are stored once.  The others are ``revisit`` records that name the first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import materialize, new_folder, open_file, write_file

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Member(NamedTuple):
    """Where a stored member's bytes lie in its ZIP file."""

    offset: int
    size: int


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page, or only its headers if ``refers_to`` has the same payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = f"urn:x-page:{'' if page_id is None else page_id}"
    target = " ".join((url or name).split()).replace(" ", "%20")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:x-page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Page, type, payload and what it refers to of one WARC record; checks a stored payload's digest."""

    def fields(head: bytes) -> dict[str, str]:
        lines = head.decode("utf-8", "replace").split("\r\n")[1:]
        return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}

    def page(name: str | None) -> int | None:
        found = (name or "").strip("<>").rpartition(":")[2]
        return int(found) if found else None

    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    stored = warc["warc-type"] == "response"
    if stored and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"{warc['warc-record-id']}: the payload doesn't match its digest")
    return {
        "page_id": page(warc["warc-record-id"]),
        "url": warc["warc-target-uri"],
        "record_type": warc["warc-type"],
        "payload_bytes": int(fields(http)["content-length"]),
        "payload_digest": digest,
        "refers_to": page(warc.get("warc-refers-to")),
        "payload": payload if stored else None,
    }


def package(records: list[tuple[int | None, bytes]]) -> bytes:
    """A ZIP package of compressed records with their page ids."""
    data, index = io.BytesIO(), []
    for page_id, raw in records:
        index.append(json.dumps({"page_id": page_id, "offset": data.tell(), "length": len(raw)}))
        data.write(raw)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(DATA, data.getvalue())
        archive.writestr(INDEX, "\n".join(index))
    return out.getvalue()


def zip_members(file: BinaryIO) -> dict[str, Member]:
    """The stored members of a ZIP file, from its directory at the end.

    Sizes and offsets that don't fit 32 bits are in the ZIP64 records.  A compressed member can't be read
    by range and raises an error.
    """
    size = file.seek(0, 2)
    file.seek(max(0, size - 65_557 - 20))  # the end record, the longest comment and the ZIP64 locator
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    entries, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack("<Q", tail[end - 12 : end - 4])[0])
        entries, length, start = struct.unpack("<QQQ", file.read(56)[32:56])
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(entries):
        method, stored, plain = struct.unpack("<10xH8xII", directory[at : at + 28])
        n_name, n_extra, n_comment = struct.unpack("<HHH", directory[at + 28 : at + 34])
        offset = struct.unpack("<I", directory[at + 42 : at + 46])[0]
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra, at = directory[at + 46 + n_name :][:n_extra], at + 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # holds, in this order, those of the three that are all ones above
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                plain, stored, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, stored, offset))
            extra = extra[4 + n :]
        if method:
            raise ValueError(f"{name} is compressed")
        file.seek(offset + 26)  # the local header may have other extra fields than the directory
        found[name] = Member(offset + 30 + sum(struct.unpack("<HH", file.read(4))), stored)
    return found


def _write(folder: str, date: str, package_bytes: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[int | None, bytes]] = []

        def write() -> pd.DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            write_file(path, package(held))
            return pd.DataFrame({"path": [path], "n_records": [len(held)]})

        size = 0
        for frame in frames:
            for page_id, url, html, refers_to in zip(frame.page_id, frame.url, frame.html, frame.refers_to):
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                raw = record(page_id, url, html.encode("utf-8", "surrogatepass"), refers_to, date)
                held.append((page_id, gzip.compress(raw, 4, mtime=0)))
                size += len(held[-1][1])
                if size >= package_bytes:
                    yield write()
                    held, size = [], 0
        if held:
            yield write()

    return run


def write_archives(pages: DataFrame, least_revisit: int = 0, date: str | None = None, package_bytes: int = 32 << 20) -> DataFrame:
    """Write pages as WARC packages and return the list of packages: path and n_records.

    ``pages`` has page_id, url and html; other columns are ignored, a null html counts as empty.  Of equal
    payloads of at least ``least_revisit`` bytes, the page with the least page_id is stored and the others
    refer to it; rows that repeat its page_id are stored again.  Without a page_id a page is stored, too.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html")).withColumn("digest", F.sha1("html"))
    long = F.octet_length("html") >= least_revisit
    shared = pages.where(long).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    first = F.when(long & (F.col("first") != F.col("page_id")), F.col("first"))
    linked = pages.join(shared.where("n > 1").drop("n"), "digest", "left").withColumn("refers_to", first)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = new_folder(pages.sparkSession, "archives")
    packages = linked.select("page_id", "url", "html", "refers_to").mapInPandas(
        _write(folder, date, package_bytes), "path string, n_records bigint"
    )
    return materialize(packages, "archive-list")


def _list(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for path in frame.path:
            with open_file(path) as file:
                members = zip_members(file)
                file.seek(members[INDEX].offset)
                lines = file.read(members[INDEX].size).decode().splitlines()
            found = pd.DataFrame([json.loads(line) for line in lines], columns=["page_id", "offset", "length"])
            found["offset"] += members[DATA].offset
            yield found.assign(path=path).astype({"page_id": "Int64"})


def list_records(packages: DataFrame) -> DataFrame:
    """Where each record lies: path, page_id, offset and length.  Reads only directories and indexes."""
    # with a stated number Spark doesn't merge the short list of packages into one task
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packages.select("path").repartition(tasks, "path").mapInPandas(
        _list, "path string, page_id bigint, offset bigint, length bigint"
    )


def _read(with_payload: bool):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to"] + ["payload"] * with_payload
        for frame in frames:
            for path, rows in frame.groupby("path", sort=False):
                with open_file(path) as file:
                    out = []
                    for offset, length in zip(rows.offset, rows.length):
                        file.seek(offset)
                        out.append(parse_record(gzip.decompress(file.read(length))))
                        if len(out) == 500:
                            yield pd.DataFrame(out, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
                            out = []
                yield pd.DataFrame(out, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    return run


def read_records(places: DataFrame, with_payload: bool = True) -> DataFrame:
    """Fetch the records that ``list_records`` found, or any part of them.

    Returned per record: page_id, url, record_type, payload_bytes and payload_digest (of the whole page,
    also for a revisit), refers_to and, if asked for, payload (null for a revisit).
    """
    columns = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint"
    return places.select("path", "offset", "length").mapInPandas(
        _read(with_payload), columns + ", payload binary" * with_payload
    )
