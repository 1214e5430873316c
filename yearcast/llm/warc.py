"""Web archives: a writer with revisit records and a reader that salvages damaged files.

Every record is a gzip member of its own. The reader checks each record in turn: the member's
checksum, the version line, the stated length, the end marks and the digests. After a failed
check it searches on for the next member or version line that starts a valid record, goes on
from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearcast.llm.files import create, opened
from yearcast.llm.rows import broadcast_if_small
from yearcast.plans.workspace import ensure_checkpoint_dir

ARCHIVE_BYTES = 512 * 2**20
CHUNK = 1 << 14
STARTS = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
REQUIRED = {"warc-type", "warc-record-id", "warc-date", "content-length"}
ID = "urn:record:"


class Damaged(Exception):
    """A record failed a check; the message says which."""


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, record_id: str, uri: str, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One response or revisit record as a gzip member.

    A revisit keeps the HTTP head of the response, with its length, and leaves out the body.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if kind == "revisit" else http + payload
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode()
    press = zlib.compressobj(5, zlib.DEFLATED, 31)
    return press.compress(b"WARC/1.1\r\n" + lines + b"\r\n" + block + b"\r\n\r\n") + press.flush()


def _member(source: io.BufferedReader, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at a place, and where it ends."""
    source.seek(at)
    unpress, parts, read = zlib.decompressobj(31), [], 0
    while not unpress.eof:
        chunk = source.read(CHUNK)
        if not chunk:
            raise Damaged("the member is cut short")
        read += len(chunk)
        try:
            parts.append(unpress.decompress(chunk))
        except zlib.error as e:
            raise Damaged(f"the member can't be unpacked: {e}") from None
    return b"".join(parts), at + read - len(unpress.unused_data)


def _plain(source: io.BufferedReader, at: int) -> tuple[bytes, int]:
    """The uncompressed record at a place, by its stated length, and where it ends."""
    size = source.seek(0, io.SEEK_END)
    source.seek(at)
    raw, seen = bytearray(), 0
    while (end := raw.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
        if VERSION_LINE.search(raw, max(1, seen - 10)):
            raise Damaged("another record starts inside the head")
        seen = len(raw)
        chunk = source.read(CHUNK)
        if not chunk:
            raise Damaged("the head has no end")
        raw += chunk
    head = end + 4
    length = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", raw[:head])
    end = at + head + _length(length[1].decode() if length else "", size - at - head) + 4
    source.seek(at)
    return source.read(end - at), end


def _length(stated: str, most: int) -> int:
    """A stated length; damaged if it isn't a number or more than the bytes that are left."""
    if not stated.isascii() or not stated.isdigit():
        raise Damaged("no valid length")
    if len(stated.lstrip("0")) > 18 or int(stated) > most:
        raise Damaged("the stated length is more than what is left")
    return int(stated)


def _fields(lines: bytes) -> dict[str, str]:
    """Fields of head lines, with names in lower case."""
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n"))}


def read_record(source: io.BufferedReader, at: int) -> tuple[dict[str, str], bytes, int]:
    """Head fields (names in lower case), block and end of the record at a place, or `Damaged`."""
    source.seek(at)
    raw, end = (_member if source.read(2) == b"\x1f\x8b" else _plain)(source, at)
    if not re.match(rb"WARC/1\.[01]\r\n", raw):
        raise Damaged("no version line")
    head, found, rest = raw.partition(b"\r\n\r\n")
    # A head that was cut short runs on into that of the record behind it.
    if any(REQUIRED <= _fields(head[m.end() :]).keys() for m in re.finditer(rb"WARC/1\.[01]\r\n", head) if m.start()):
        raise Damaged("another record starts inside the head")
    fields = _fields(head.partition(b"\r\n")[2])
    length = _length(fields.get("content-length", "") if found else "", len(rest))
    block, marks = rest[:length], rest[length:]
    if marks != b"\r\n\r\n":
        raise Damaged("the stated length doesn't fit")
    stated = fields.get("warc-block-digest", "")
    if stated.startswith("sha1:") and stated[5:] != digest(block):
        raise Damaged("the block has another digest")
    return fields, block, end


def starts_after(source: io.BufferedReader, at: int) -> Iterator[int]:
    """Places from `at` on where a gzip member or a version line may start."""
    base, tail = at, b""
    source.seek(base)
    while chunk := source.read(1 << 20):
        seen = tail + chunk
        start = base - len(tail)
        for m in STARTS.finditer(seen):
            if m.end() > len(tail):
                yield start + m.start()
        base += len(chunk)
        source.seek(base)
        tail = seen[-12:]


def salvaged(source: io.BufferedReader) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """Every valid record and every gap of an archive in order: start, end, the failed check
    (None for records), head fields and block."""
    source.seek(0, io.SEEK_END)
    size, at = source.tell(), 0
    while at < size:
        try:
            fields, block, end = read_record(source, at)
        except Damaged as why:
            for start in starts_after(source, at + 1):
                try:
                    fields, block, end = read_record(source, start)
                except Damaged:
                    continue
                yield at, start, str(why), {}, b""
                at = start
                break
            else:
                yield at, size, str(why), {}, b""
                return
        yield at, end, None, fields, block
        at = end


def archived(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write a record per page into archives below `folder`; returns their paths and sizes.

    Of pages with equal payloads of at least `least_bytes`, the one with the largest id is
    stored and the others refer to it. Null payloads are empty ones. Rows that repeat the
    stored page, and rows without an id, are stored as well. Where an id occurs with several
    payloads, each is stored or refers to a copy of its own; a revisit's payload digest tells
    which record of that id it means. Other input columns are not read.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    keyed = rows.where(F.octet_length("payload") >= least_bytes).select("id", "sha1")
    stored = keyed.groupBy("sha1").agg(F.max("id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keyed.join(stored, "sha1").where("id <> stored").select("id", "sha1", "stored").distinct().checkpoint()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uri = out = None
        size = 0
        for batch in batches:
            for page, url, body, first in zip(batch["id"], batch["url"], batch["payload"], batch["stored"]):
                if out is None:
                    (uri, out), size = create(folder, ".warc.gz"), 0
                name = lambda x: f"{ID}{x}" if x else ID
                packed = record("revisit" if first else "response", name(page), url or "", date, body, name(first) if first else None)
                out.write(packed)
                size += len(packed)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    yield pd.DataFrame({"path": [uri], "bytes": [size]})
                    out = None
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [uri], "bytes": [size]})

    text = lambda c: F.col(c).cast("string").alias(c)  # ids keep every digit on their way through pandas
    joined = rows.join(broadcast_if_small(revisits), ["id", "sha1"], "left").select(text("id"), "url", "payload", text("stored"))
    return joined.mapInPandas(write, "path string, bytes long").checkpoint()


def records(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records and gaps of archives, given by their `path`.

    Returns path, start, end, gap (the failed check where bytes were skipped, else null),
    record_type, record_id, target_uri, refers_to, payload_bytes, payload_digest and payload.
    Length and digest are those of the full payload, for revisits as their head states them.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                rows, held = [], 0
                with opened(path) as source:
                    for start, end, gap, head, block in salvaged(source):
                        http, _, body = block.partition(b"\r\n\r\n")
                        kind = head.get("warc-type")
                        length, sha = len(body), digest(body)
                        if kind == "revisit":
                            stated = re.search(rb"(?i)\ncontent-length:[ \t]*0*(\d{1,18})(?!\d)", http)
                            length, sha = int(stated[1]) if stated else None, head.get("warc-payload-digest", "").removeprefix("sha1:")
                        plain = lambda name: head[name].strip("<>") if name in head else None
                        rows.append((path, start, end, gap, kind, plain("warc-record-id"), plain("warc-target-uri"), plain("warc-refers-to"), None if gap else length, None if gap else sha, body if with_payload and not gap else None))
                        held += len(body) if with_payload else 100
                        if held > 1 << 24:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    schema = "path string, start long, end long, gap string, record_type string, record_id string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    columns = [c.split()[0] for c in schema.split(", ")]
    return archives.select("path").mapInPandas(read, schema)


def id_in(column: str) -> Column:
    """The page id inside a record's name."""
    return F.expr(f"try_cast(substring({column}, {len(ID) + 1}) as bigint)")
