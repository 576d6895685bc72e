"""WARC archives of web pages: a writer, and a reader that survives damage.

Archives are gzip files with one member per record, as web-archive tools
expect.  Spark writes and commits them, so lost tasks are simply repeated and
any file system that Spark can reach will do.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.session import shared_dir

# An archive is read back as one value, which cannot be above 2 GB.
ARCHIVE_BYTES = 1_500_000_000
HEADER_BYTES = 1_000

GZIP_START = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_FIELDS = (
    "archive string, position long, page_id string, url string, record_type string, payload_digest string, "
    "payload_bytes long, refers_to string, payload binary, problem string, problem_bytes long"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One WARC record: a response, or a revisit if ``refers_to`` names one."""
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    block = HTTP_HEAD
    if refers_to is None:
        block += payload
    else:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head["WARC-Block-Digest"] = f"sha1:{payload_digest(block)}"
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def compress(data: bytes) -> bytes:
    """Gzip members of under 16 MB each, whose last byte is therefore zero."""
    out = b""
    for at in range(0, len(data), 1 << 23):
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        out += packer.compress(data[at:at + (1 << 23)]) + packer.flush()
    return out


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write a record for every row of ``pages`` (``page_id, url, html``) under ``path``.

    Of the pages with equal payloads of at least ``min_revisit_bytes`` bytes,
    the one with the largest ``page_id`` is stored whole and the others refer
    to it; smaller payloads are all stored.  A NULL ``html`` is an empty
    payload, a NULL ``url`` leaves out the address.  Repeated rows with the
    largest ``page_id`` are all stored whole, and a NULL ``page_id`` refers to
    an equal page that has one.

    Only digests are grouped, after partial aggregation, and stored before the
    join, so that the pages that share a payload can be split over tasks.  An
    archive holds at most as many records as keep it below ``ARCHIVE_BYTES``.
    """
    shared_dir(pages.sparkSession)
    html = F.coalesce(F.col("html"), F.lit(""))
    longest = pages.agg(F.max(F.coalesce(F.octet_length("html"), F.lit(0)) + 3 * F.coalesce(F.octet_length("url"), F.lit(0)))).first()[0] or 0
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("_sha1"))
    stored = keyed.where(F.octet_length("html") >= min_revisit_bytes).groupBy("_sha1").agg(
        F.max("page_id").alias("_stored")
    ).checkpoint()
    joined = keyed.join(stored, "_sha1", "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page_id"), "url", "html",
        F.when(~F.col("page_id").eqNullSafe(F.col("_stored")), F.col("_stored").cast("string")).alias("refers_to"),
    )

    def members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                payload = row.html.encode("utf-8", "replace")
                url, refers_to = (x if isinstance(x, str) else None for x in (row.url, row.refers_to))
                out.append(compress(record(row.page_id, url, payload, payload_digest(payload), refers_to))[:-1])
            yield pd.DataFrame({"value": out})

    # The text writer adds the zero byte that ends each member.
    joined.mapInPandas(members, "value binary").select(F.col("value").cast("string")).write.option(
        "lineSep", "\0"
    ).option("maxRecordsPerFile", max(1, ARCHIVE_BYTES // (longest + HEADER_BYTES))).text(path)


def _member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """The content of the gzip member at ``at``, its end, and what cut it short."""
    unpacker, content, step = zlib.decompressobj(31), [], 1 << 16
    while at < len(data):
        before = unpacker.copy()
        try:
            content.append(unpacker.decompress(data[at:at + step]))
        except zlib.error as error:
            if step == 1:
                return b"".join(content), at, str(error)
            # Byte by byte, all that stands before the damage comes out.
            unpacker, step = before, 1
            continue
        at = min(at + step, len(data))
        if unpacker.eof:
            return b"".join(content), at - len(unpacker.unused_data), None
    return b"".join(content), at, "gzip member is cut off"


def _unpacked(content: bytes, need_digest: bool) -> tuple[list[dict], list[dict]]:
    """All sound records of a member's content, and the gaps between them."""
    found, gaps, at, gap = [], [], 0, None
    while at < len(content):
        try:
            fields, end = _parse(content, at, need_digest)
        except ValueError as error:
            gap = gap or (at, str(error))
            at = content.find(VERSION, at + 1)
            if at >= 0:
                continue
            at = end = len(content)
        else:
            found.append(fields)
        if gap:
            gaps.append({"problem": gap[1], "problem_bytes": at - gap[0]})
            gap = None
        at = end
    return found, gaps


def _parse(data: bytes, at: int, need_digest: bool = False) -> tuple[dict, int]:
    """The checked record at ``at`` of plain WARC data, and its end."""
    if not data.startswith(VERSION, at):
        raise ValueError("no version line")
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        raise ValueError("header is cut off")
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    head = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not head.get("content-length", "").isdigit():
        raise ValueError("no content length")
    end = head_end + 4 + int(head["content-length"])
    block = data[head_end + 4:end]
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    if (digest := head.get("warc-block-digest")) and digest != f"sha1:{payload_digest(block)}":
        raise ValueError("block digest differs")
    if need_digest and not digest:
        raise ValueError("no block digest in a damaged gzip member")
    name = lambda field: re.sub(r"^<urn:page:(.*)>$", r"\1", head[field]) if field in head else None
    payload = block.partition(b"\r\n\r\n")[2] if head.get("warc-type") == "response" else None
    length = head.get("payload-length", "")
    return {
        "page_id": name("warc-record-id"), "url": head.get("warc-target-uri"), "record_type": head.get("warc-type"),
        "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": int(length) if length.isdigit() else None if payload is None else len(payload),
        "refers_to": name("warc-refers-to"), "payload": payload,
    }, end + 4


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive, plain or gzipped, and its unreadable gaps.

    After a failed check the search goes on at the next gzip member or version
    line that starts a sound record, also inside a gzip member; a broken member
    gives the records before the damage.  Records and gaps inside a member have
    the member's position, and such gaps count unpacked bytes.  Gaps have ``problem`` and
    ``problem_bytes`` instead of record fields.
    """
    at = 0
    gap: tuple[int, str] | None = None
    while at < len(data):
        try:
            found, inner = [], []
            if data.startswith(GZIP_START, at):
                content, end, broken = _member(data, at)
                while not broken and content.startswith(VERSION) and data.startswith(GZIP_START, end):
                    try:  # a long record goes on in the next member
                        _parse(content, 0)
                        break
                    except ValueError:
                        more, further, cut = _member(data, end)
                        if cut or more.startswith(VERSION):
                            break
                        content, end = content + more, further
                found, inner = _unpacked(content, need_digest=broken is not None)
                if broken:
                    raise ValueError(broken)
                if inner and not found:
                    raise ValueError(inner[0]["problem"])
            else:
                fields, end = _parse(data, at)
                found = [fields]
        except ValueError as error:
            if found and gap:
                yield {"position": gap[0], "problem": gap[1], "problem_bytes": at - gap[0]}
                gap = None
            yield from ({"position": at, **fields} for fields in found)
            gap = gap or (at, str(error))
            starts = [s for s in (data.find(GZIP_START, at + 1), data.find(VERSION, at + 1)) if s >= 0]
            at = min(starts, default=len(data))
            continue
        if gap:
            yield {"position": gap[0], "problem": gap[1], "problem_bytes": at - gap[0]}
            gap = None
        yield from ({"position": at, **fields} for fields in [*found, *inner])
        at = end
    if gap:
        yield {"position": gap[0], "problem": gap[1], "problem_bytes": len(data) - gap[0]}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps of all archives under ``path``.

    Rows with a ``problem`` are gaps: ``position`` and ``problem_bytes`` tell
    where bytes could not be read.  The others are records.  An archive is
    read by one task, so archives should stay under a few hundred MB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    columns = [field.split()[0] for field in RECORD_FIELDS.split(", ")]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive, content in zip(frame["path"], frame["content"], strict=True):
                rows, size = [], 0
                for fields in salvage(content):
                    rows.append([archive, *(fields.get(c) for c in columns[1:])])
                    size += len(fields.get("payload") or b"")
                    if size > 8_000_000:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    return files.mapInPandas(read, RECORD_FIELDS)
