"""Web archives packed in ZIP files, read by ranges without unpacking.

A package holds WARC files and their indexes as stored members, so a byte
range of the package is a byte range of the member.  The reader fetches the
end of the file, follows it to the central directory (also in the ZIP64 form
for packages over 4 GB), finds the stored archives and indexes, and then reads
single records by offset and length.

Packages lie on any file system that pyarrow opens by URI.  Records are
compressed one by one, as is usual for WARC files.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.corpus import whole_text
from pricelake.sources.workspace import stage_parquet

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# A task starts another package when one has grown to this size.
PACKAGE_BYTES = 256 << 20
# Ranges of a package that lie this close together are fetched at once.
FETCH_BYTES = 4 << 20

END_OF_DIRECTORY = b"PK\x05\x06"
ZIP64_LOCATOR = b"PK\x06\x07"
ZIP64_END = b"PK\x06\x06"
DIRECTORY_ENTRY = b"PK\x01\x02"
LOCAL_HEADER = b"PK\x03\x04"
ZIP64_EXTRA = 0x0001
FULL32, FULL16 = 0xFFFFFFFF, 0xFFFF

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"


@dataclass(frozen=True)
class Member:
    """A file inside a package: where its bytes are and how they are kept."""

    name: str
    method: int
    size: int
    compressed_size: int
    header_offset: int


def _read(file, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)


def read_directory(file, file_size: int) -> list[Member]:
    """The members listed in a ZIP file's central directory."""
    # The end record has 22 bytes and a comment of up to 65,535.
    tail_at = max(0, file_size - 22 - FULL16)
    tail = _read(file, tail_at, file_size - tail_at)
    end = tail.rfind(END_OF_DIRECTORY)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    entries, size, offset = struct.unpack_from("<HII", tail, end + 10)
    if FULL16 == entries or FULL32 in (size, offset):
        locator = _read(file, tail_at + end - 20, 20)
        if locator[:4] == ZIP64_LOCATOR:
            record = _read(file, struct.unpack_from("<Q", locator, 8)[0], 56)
            if record[:4] != ZIP64_END:
                raise ValueError("the ZIP64 locator points to no ZIP64 record")
            entries, size, offset = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = _read(file, offset, size), 0, []
    for _ in range(entries):
        if directory[at : at + 4] != DIRECTORY_ENTRY:
            raise ValueError("the central directory is damaged")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        plain, packed, header = _zip64_sizes(extra, plain, packed, header)
        members.append(Member(name, method, plain, packed, header))
        at += 46 + name_size + extra_size + comment_size
    return members


def _zip64_sizes(extra: bytes, *values: int) -> Iterator[int]:
    """Replaces each full 32-bit value by the next one from the ZIP64 field."""
    large: list[int] = []
    while len(extra) >= 4:
        kind, size = struct.unpack_from("<HH", extra)
        if kind == ZIP64_EXTRA:
            large = list(struct.unpack_from(f"<{min(size // 8, 3)}Q", extra, 4))
        extra = extra[4 + size :]
    return (large.pop(0) if v == FULL32 and large else v for v in values)


def data_offset(file, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed; only stored members can be read by range")
    header = _read(file, member.header_offset, 30)
    if header[:4] != LOCAL_HEADER:
        raise ValueError(f"{member.name} has no local header")
    return member.header_offset + 30 + sum(struct.unpack_from("<HH", header, 26))


def _base32(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def _record(page_id, url: str, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    body = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if revisit:
        head |= {"WARC-Refers-To": RECORD_ID.format(refers_to), "WARC-Profile": REVISIT_PROFILE}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def _packages(rows: Iterator[tuple], folder: str, date: str) -> Iterator[str]:
    """Writes packages to ``folder`` and gives the URI of each finished one."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    row = next(rows, None)
    while row is not None:
        name, index, offset = f"{uuid.uuid4().hex}.wacz", [], 0
        with system.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                while row is not None and offset < PACKAGE_BYTES:
                    page_id, url, html, sha1, refers_to = row
                    url, digest = quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"), _base32(sha1)
                    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
                    data = _record(page_id, url, html.encode(), digest, refers_to, date)
                    data = pack.compress(data) + pack.flush()
                    archive.write(data)
                    entry = {"url": url, "digest": digest, "filename": ARCHIVE, "offset": offset, "length": len(data)}
                    index.append(f"{url} {date} {json.dumps(entry)}\n")
                    offset += len(data)
                    row = next(rows, None)
            package.writestr(INDEX, "".join(sorted(index)))
        yield f"{folder}/{name}"


def write_packages(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Packs ``page_id, url, html`` into archives below ``folder``; returns their URIs.

    Of pages with equal payloads, the one with the smallest id becomes a
    response and the others revisit it; a NULL html is an empty payload.
    Pages that tie for the smallest id are all responses.  Pages without an id
    revisit a page that has one.  A task that runs again writes new files, and
    only those of the attempt that succeeded are in the returned table.
    """
    html = whole_text(F.col("html"))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first_page"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_page")), F.col("first_page"))
    ready = rows.join(first, "sha1").select("page_id", "url", "html", "sha1", refers_to.alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def plain(ids: pd.Series) -> list:
            return [None if pd.isna(i) else int(i) for i in ids]

        every = (
            row for b in batches
            for row in zip(plain(b["page_id"]), b["url"], b["html"], b["sha1"], plain(b["refers_to"]))
        )
        for uri in _packages(every, folder, date):
            yield pd.DataFrame({"package": [uri]})

    return stage_parquet(ready.mapInPandas(write, "package string"), "packages")[0]


def package_index(packages: DataFrame) -> DataFrame:
    """The records of packages: ``package, url, start, length``, by package offset.

    Compressed members are passed over, as their ranges cannot be read.
    """

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["package"]:
                system, path = fs.FileSystem.from_uri(uri)
                with system.open_input_file(path) as file:
                    stored = [m for m in read_directory(file, file.size()) if m.method == zipfile.ZIP_STORED]
                    starts = {m.name: data_offset(file, m) for m in stored}
                    for member in stored:
                        if not member.name.endswith(".cdxj"):
                            continue
                        lines = _read(file, starts[member.name], member.size).decode().splitlines()
                        entries = [json.loads(line.split(" ", 2)[2]) for line in lines]
                        found = sorted(
                            (starts[e["filename"]] + int(e["offset"]), int(e["length"]), e["url"])
                            for e in entries if e["filename"] in starts
                        )
                        yield pd.DataFrame(found, columns=["start", "length", "url"]).assign(package=uri)[
                            ["package", "url", "start", "length"]
                        ]

    return packages.mapInPandas(look, "package string, url string, start long, length long")


def parse_record(data: bytes) -> dict:
    """Page, type, payload and digests of one compressed WARC record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and digest != _base32(hashlib.sha1(payload).hexdigest()):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")

    def page(field: str) -> int | None:
        found = fields.get(field, "").removeprefix("<urn:page:").rstrip(">")
        return int(found) if found else None

    return {
        "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "payload": payload if fields["WARC-Type"] == "response" else None,
        "payload_bytes": length, "payload_digest": digest, "refers_to": page("WARC-Refers-To"),
    }


def read_records(index: DataFrame) -> DataFrame:
    """Reads the records that ``index`` lists, each from its range of its package.

    ``payload`` is NULL for revisits; their length and digest are those of the
    payload they stand for.
    """
    columns = ["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, ranges in batch.groupby("package", sort=False):
                system, path = fs.FileSystem.from_uri(uri)
                with system.open_input_file(path) as file:
                    ranges = ranges.sort_values("start")
                    # Neighbouring records come in one read of bounded size.
                    for _, near in ranges.groupby(ranges["start"] // FETCH_BYTES):
                        at = int(near["start"].iloc[0])
                        data = _read(file, at, int((near["start"] + near["length"]).max()) - at)
                        found = [parse_record(data[s - at : s - at + n]) for s, n in zip(near["start"], near["length"])]
                        frame = pd.DataFrame(found, columns=columns)
                        yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    return index.mapInPandas(
        read, "page_id long, url string, record_type string, payload binary, payload_bytes long,"
        " payload_digest string, refers_to long",
    )
