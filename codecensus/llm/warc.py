"""Writing pages to WARC archives and reading archives back.

Every record is a gzip member of its own, so readers can start at any record and
never hold more than a piece of one. Each task writes or reads whole archives,
one after the other, through the file system that the archive's path names.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codecensus.session import staged

VERSION = b"WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"
UNSAFE = re.compile(r"[\x00-\x20\x7f]")
PIECE = 1 << 20
LONGEST_HEAD = 1 << 20
ARCHIVE_BYTES = 1 << 30
BATCH_BYTES = 16 << 20


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """`pages` (page_id, url, payload) with `refers_to`: the newest page of the same payload, null for that page itself.

    Payloads shorter than `least_bytes` are never shared. A page without an id
    refers to one that has it; if no page has, none refers. A null payload is empty.
    """
    # Only digests and ids are grouped, so a payload that very many pages share costs no more than others.
    digest = F.sha1("payload")
    facts = staged(pages.where(F.octet_length("payload") >= least_bytes).select("page_id", digest.alias("digest")),
                   "payloads")
    newest = (facts.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages"))
              .where("pages > 1 and refers_to is not null").drop("pages"))
    revisits = facts.join(newest, "digest").where("not page_id <=> refers_to").distinct().alias("r")
    same = F.col("p.page_id").eqNullSafe(F.col("r.page_id")) & (digest == F.col("r.digest"))
    return pages.alias("p").join(revisits, same, "left").select("p.page_id", "p.url", "p.payload", "r.refers_to")


def page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes | None, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that only names the page which has it."""
    payload = payload or b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + END
    block = http + payload if refers_to is None else http
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": page_uri(page_id),
        "WARC-Date": date,
        # Blanks and control characters would break the header; everything else stays as it is.
        "WARC-Target-URI": None if url is None else UNSAFE.sub(lambda c: quote(c[0]), url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": None if refers_to is None else page_uri(refers_to),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = [VERSION, *(f"{name}: {value}".encode() for name, value in head.items() if value is not None)]
    return b"\r\n".join(lines) + END + block + END


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write `pages` (page_id, url, payload, refers_to) to archives in `folder`; (path, records, bytes) of each.

    A new archive begins once one has `archive_bytes`. Every attempt of a task
    writes files of its own, and only those of attempts that succeeded are in the
    result, so read the archives it lists rather than all that lie in the folder.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, top = fs.FileSystem.from_uri(folder)
        files.create_dir(top, recursive=True)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        row = next(rows, None)
        while row is not None:
            name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            with files.open_output_stream(f"{top}/{name}", compression=None) as out:
                while row is not None and size < archive_bytes:
                    member = zlib.compress(record(*row, date), wbits=31)
                    out.write(member)
                    records, size, row = records + 1, size + len(member), next(rows, None)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records], "bytes": [size]})

    ready = pages.select("page_id", "url", F.col("payload").cast("binary"), "refers_to")
    return staged(ready.mapInArrow(write, "path string, records bigint, bytes bigint"), "archives")


class Broken(ValueError):
    """An archive can't be read beyond this place."""


class Members:
    """The gzip members of a stream, inflated piece by piece."""

    def __init__(self, read: Callable[[int], bytes]):
        self.read, self.rest = read, b""

    def start(self) -> bool:
        """Go on to the next member; false at the end of the stream."""
        self.rest = self.rest or self.read(PIECE)
        self.inflate = zlib.decompressobj(wbits=31)
        return bool(self.rest)

    def piece(self) -> bytes:
        """The next bytes of the member, at most PIECE; none at its end."""
        while not self.inflate.eof:
            data = self.rest or self.read(PIECE)
            try:
                found = self.inflate.decompress(data, PIECE)
            except zlib.error as error:
                raise Broken(f"not a gzip member: {error}") from error
            self.rest = self.inflate.unconsumed_tail or self.inflate.unused_data
            if found:
                return found
            if not data and not self.inflate.eof:
                raise Broken("the archive ends within a record")
        return b""


def head_and_rest(members: Members, start: bytes = b"") -> tuple[bytes, bytes]:
    """The bytes up to the first empty line, and what has been read beyond it."""
    while END not in start:
        piece = members.piece()
        if not piece or len(start) > LONGEST_HEAD:
            raise Broken("no end of a record's header")
        start += piece
    head, _, rest = start.partition(END)
    return head, rest


def fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; a line that starts with a blank continues the one before."""
    lines = head.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def number(value: str | None) -> int | None:
    return int(value) if value and value.isascii() and value.isdigit() else None


def hex_digest(label: str | None) -> str | None:
    """A `sha1:` label's digest in lower-case hex, whether it is written in hex or base 32."""
    method, _, value = (label or "").partition(":")
    if method.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value, casefold=True).hex() if len(value) == 32 else None


def next_record(members: Members, payloads: bool) -> dict:
    """Read one record by its content length, hashing the payload on the way."""
    head, data = head_and_rest(members)
    if not head.startswith(b"WARC/"):
        raise Broken("not a WARC record")
    named = fields(head)
    left = number(named.get("content-length"))
    if left is None:
        raise Broken("a record without content length")
    http = {}
    if named.get("content-type", "").startswith("application/http") and left:
        http_head, rest = head_and_rest(members, data)
        data = http_head + END + rest
        # A block without an empty line is all header.
        start = min(left, len(http_head) + len(END))
        left, data = left - start, data[start:]
        http = fields(http_head)
    digest, kept, size = hashlib.sha1(), [], 0
    while left > 0:
        data = data or members.piece()
        if not data:
            raise Broken("a record shorter than its content length")
        part, data = data[:left], data[left:]
        digest.update(part)
        left, size = left - len(part), size + len(part)
        if payloads:
            kept.append(part)
    while piece := members.piece():
        data = (data + piece)[:len(END) + 1]
    if left or data != END:
        raise Broken("a record that doesn't end where its content length says")
    stated, kind = hex_digest(named.get("warc-payload-digest")), named.get("warc-type")
    revisit = kind == "revisit"
    return {
        "record_id": named.get("warc-record-id", "").strip("<>"), "record_type": kind,
        "url": named.get("warc-target-uri"), "refers_to": named.get("warc-refers-to", "").strip("<>") or None,
        # A revisit has no payload; its headers tell what the payload it stands for is like.
        "payload_bytes": number(http.get("content-length")) if revisit else size,
        "payload_digest": stated if revisit else digest.hexdigest(),
        "payload": b"".join(kept) if payloads and not revisit else None,
        "problem": None if revisit or stated in (None, digest.hexdigest()) else "payload differs from its digest",
    }


RECORD = pa.schema([("path", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                    ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("payload", pa.binary()), ("problem", pa.string())])


def archive_records(path: str, payloads: bool) -> Iterator[dict]:
    files, inner = fs.FileSystem.from_uri(path)
    with files.open_input_stream(inner, compression=None) as source:
        members = Members(source.read)
        try:
            while members.start():
                yield {"path": path, **next_record(members, payloads)}
        except Broken as error:
            yield {"path": path, "problem": str(error)}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives that column `path` lists.

    (path, record_id, record_type, url, refers_to, payload_bytes, payload_digest,
    payload, problem). Size and SHA-1 of a payload are those of what was read, and
    of a revisit those that its headers state for the payload it shares. A
    payload that doesn't match the digest in its header is returned with a `problem`.
    An archive that is cut off or isn't WARC ends with a row that has only path and
    `problem`; other archives don't suffer. An empty archive has no rows. Without
    `payloads` no more than a piece of any record is held.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in archive_records(path, payloads):
                held.append(row)
                size += 500 + len(row.get("payload") or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(held, schema=RECORD)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema=RECORD)

    paths = archives.select("path")
    # One archive a task: how long a task takes then depends on an archive's size alone.
    return paths.repartition(max(1, paths.count())).mapInArrow(
        read, "path string, record_id string, record_type string, url string, refers_to string, payload_bytes bigint, "
              "payload_digest string, payload binary, problem string")
