"""Writing pages as WARC archives and reading archives back, damaged ones too.

The writer stores each page as a gzip member of its own.  The reader walks an
archive from record to record and checks each one: the compressed member's
checksum, the headers, the length and the block digest.  Where a check fails it
looks for the next gzip member or version line that passes, goes on from
there, and reports the bytes in between as a gap.  Of a damaged member that holds
several records it keeps those whose own digests are right.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.tables import cut_lineage

# Pages with equal payloads from this size on are stored once.
REVISIT_BYTES = 1000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("archive string, start long, end long, content_start long, content_end long, gap string, record_type string, record_id string, "
           "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary")

_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_NEXT = re.compile(re.escape(_MEMBER) + b"|" + _VERSION.pattern)
_HEAD_END = re.compile(rb"\r\n\r\n|\r\nWARC/1\.[01]\r\n")
_PADDING = re.compile(rb"[\x00\r\n]*")
_CHUNK = 1 << 16


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _hex_digest(header: str) -> str | None:
    """The stated SHA-1 in hexadecimal; null if the header holds another kind of digest."""
    text = header.removeprefix("sha1:")
    try:
        return base64.b32decode(text).hex() if len(text) == 32 else bytes.fromhex(text).hex()
    except ValueError:
        return None


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit that names the page that has it."""
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _page_urn(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "X-Payload-Length": len(payload),
        "Content-Length": len(block),
    }
    if url:
        headers["WARC-Target-URI"] = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": _page_urn(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``page_id, url, html`` as gzip-compressed WARC files under ``path``.

    A null html is an empty payload; a null url leaves out the target.  Of pages
    with equal payloads of at least ``REVISIT_BYTES`` bytes the one with the
    largest page_id is stored whole and the others refer to it; rows that repeat
    that id are stored whole too.  Other columns are ignored.  Members are
    separated by one zero byte, which gzip readers skip as padding.
    """
    html = F.coalesce("html", F.lit(""))
    payload_key = F.when(F.octet_length(html) >= REVISIT_BYTES, F.sha1(html.cast("binary")))
    keyed = pages.select("page_id", "url", html.alias("html"), payload_key.alias("key"))
    # Only payloads that occur again: small, and stored so that its size is known to the join.
    repeated = cut_lineage(
        keyed.where("key is not null").groupBy("key")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
        .select("key", "holder"))
    rows = (keyed.join(repeated, "key", "left")
            .select("page_id", "url", "html",
                    F.when(F.col("holder") != F.col("page_id"), F.col("holder")).alias("refers_to")))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                packed = [gzip.compress(format_record(page_id, url, html.encode(), refers_to), 6, mtime=0)
                          for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in part.columns))]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["member"])

    (rows.mapInArrow(members, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").text(path))


class Part(NamedTuple):
    """A record with its headers and block, or a gap with the reason.

    ``content`` says where a part of a gzip member lies in the member's content.
    """

    start: int
    end: int
    gap: str | None
    headers: dict[str, str]
    block: bytes
    content: tuple[int, int] | None = None


def _member(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """The content of the gzip member at ``start``, its end, and the failed check if it is damaged.

    A damaged member's content goes up to the first byte that cannot be unpacked.
    """
    unpack, parts, at = zlib.decompressobj(31), [], start
    while not unpack.eof:
        if at >= len(data):
            return b"".join(parts), len(data), "cut short"
        before = unpack.copy()
        try:
            parts.append(unpack.decompress(data[at:at + _CHUNK]))
        except zlib.error as error:
            try:  # once more, byte by byte, to have all that comes before the damage
                for at in range(at, at + _CHUNK):
                    parts.append(before.decompress(data[at:at + 1]))
            except zlib.error:
                pass
            return b"".join(parts), at, str(error)
        at += _CHUNK
    return b"".join(parts), min(at, len(data)) - len(unpack.unused_data), None


def _record(data: bytes, start: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and end of the plain record at ``start``; ValueError if a check fails."""
    found = _HEAD_END.search(data, start) if data.startswith(b"WARC/1.", start) else None
    if not found or found[0] != b"\r\n\r\n":
        raise ValueError("no record header")
    blank = found.start()
    lines = data[start:blank].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise ValueError("no content length")
    end = blank + 4 + int(length)
    block = data[blank + 4:end]
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest != _digest(block):
        raise ValueError("wrong digest")
    return headers, block, end + 4


def _records_within(content: bytes, damage: str | None) -> list[tuple[str | None, dict[str, str], bytes, int, int]]:
    """``gap, headers, block, start, end`` of the records in a member's content and the gaps between them.

    In a damaged member only a record's digest can show that it is sound.
    """
    found, at, gap, reason = [], 0, None, ""
    while at < len(content):
        try:
            headers, block, end = _record(content, at)
            if damage and not headers.get("warc-block-digest", "").startswith("sha1:"):
                raise ValueError(damage)
        except ValueError as error:
            gap, reason = (at, str(error)) if gap is None else (gap, reason)
            again = _VERSION.search(content, at + 1)
            at = again.start() if again else len(content)
            continue
        if gap is not None:
            found.append((reason, {}, b"", gap, at))
            gap = None
        found.append((None, headers, block, at, end))
        at = end
    if gap is not None or damage:
        found.append((damage or reason, {}, b"", at if gap is None else gap, at))
    return found


def salvage(data: bytes) -> Iterator[Part]:
    """All sound records of an archive, in order, and the gaps between them."""
    at, gap, reason = _PADDING.match(data).end(), None, ""
    while at < len(data):
        packed, damage = data.startswith(b"\x1f\x8b", at), None
        try:
            if packed:
                content, end, damage = _member(data, at)
                found = _records_within(content, damage)
                if content and all(part[0] for part in found):
                    raise ValueError(found[0][0])
                if damage and not content:
                    raise ValueError(damage)
            else:
                headers, block, end = _record(data, at)
                found = [(None, headers, block, 0, 0)]
        except ValueError as error:
            gap, reason = (at, str(error)) if gap is None else (gap, reason)
            again = _NEXT.search(data, at + 1)
            at = again.start() if again else len(data)
            continue
        if damage:  # unpacking may have run on into the next member
            members = data.find(_MEMBER, at + 1), data.find(b"WARC/1.", end)
            end = min((k for k in members if k >= 0), default=len(data))
        if gap is not None:
            yield Part(gap, at, reason, {}, b"")
            gap = None
        for failed, headers, block, first, last in found:
            yield Part(at, end, failed, headers, block, (first, last) if packed else None)
        at = _PADDING.match(data, end).end()
    if gap is not None:
        yield Part(gap, len(data), reason, {}, b"")


def _payload(headers: dict[str, str], block: bytes) -> bytes:
    if headers.get("content-type", "").startswith("application/http"):
        return block.partition(b"\r\n\r\n")[2]
    return block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives under ``path``, compressed or not.

    ``gap`` holds the failed check for a quarantined byte range and is null for
    records; ``payload_digest`` is a hexadecimal SHA-1; ``start`` and ``end`` are byte
    positions in the archive, those of the whole member for a part of a gzip member,
    whose place in the unpacked content ``content_start`` and ``content_end`` give.
    For revisits the payload's digest and size are those their headers state.  An
    archive is read whole by one task, so its size must fit an executor.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        kinds = [pa.string(), *[pa.int64()] * 4, *[pa.string()] * 6, pa.int64(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for i in range(batch.num_rows):
                archive, rows, held = batch.column("path")[i].as_py(), [], 0
                for part in salvage(batch.column("content")[i].as_py()):
                    place = (archive, part.start, part.end, *(part.content or (None, None)))
                    if part.gap is not None:
                        rows.append((*place, part.gap, *[None] * 7))
                        continue
                    get, payload = part.headers.get, _payload(part.headers, part.block)
                    revisit = get("warc-type") == "revisit"
                    size = get("x-payload-length", "") if revisit else len(payload)
                    rows.append((*place, None, get("warc-type"), get("warc-record-id"),
                                 get("warc-target-uri"), get("warc-refers-to"),
                                 _hex_digest(get("warc-payload-digest", "")) if revisit
                                 else hashlib.sha1(payload).hexdigest(),
                                 int(size) if str(size).isdigit() else None, None if revisit else payload))
                    held += len(payload)
                    if held > 4_000_000:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(records, RECORDS)


def page_id_of(urn):
    """The page id in a record id that this module's writer made."""
    return F.regexp_extract(urn, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
