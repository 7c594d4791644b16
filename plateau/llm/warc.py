"""Web archives: writing and sequential reading of WARC records.

Every record is a gzip member of its own.  Pages with equal payloads are stored once: the page with the smallest id is a
response, the others are revisits that name it.  The reader inflates member by member, takes as many bytes as the record's
Content-Length says, and checks its digest.

Archives are written and read by Spark's own file sources, so they may lie in any store that Spark reaches.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.llm.common import map_rows, read, small_or_shuffled
from plateau.session import checkpoint_dir

REVISIT_BYTES = 100
CHUNK = 1 << 16
RECORDS_PER_FILE = 2_000
PAGE = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A WARC record: a response, or a revisit of the page it refers to, whose block ends after the HTTP headers."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{PAGE}{'' if page is None else page}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", " ".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields[2:2] = [("WARC-Refers-To", f"<{PAGE}{refers_to}>"), ("WARC-Profile", PROFILE)]
    return b"WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields).encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """A gzip member whose last byte is zero, without that byte.

    The last byte of a member is the highest of its length, which is zero below 16 MiB.  A longer one is followed by an
    empty member.  The text writer ends each row with the missing zero byte.
    """
    def gzip(content: bytes) -> bytes:
        deflate = zlib.compressobj(wbits=31)
        return deflate.compress(content) + deflate.flush()

    packed = gzip(data)
    return packed[:-1] if packed[-1] == 0 else packed + gzip(b"")[:-1]


def members(archive: bytes) -> Iterator["Member"]:
    """The gzip members of an archive, one after the other."""
    at = 0
    while at < len(archive):
        reader = Member(archive, at)
        yield reader
        at = reader.end()


class Member:
    """Reads a gzip member piece by piece."""

    def __init__(self, archive: bytes, start: int):
        self.archive, self.at = memoryview(archive), start
        self.inflate, self.held = zlib.decompressobj(wbits=31), b""

    def more(self) -> bool:
        """Inflate the next piece; False at the member's end."""
        if self.inflate.eof:
            return False
        piece = self.archive[self.at : self.at + CHUNK]
        if not piece:
            raise ValueError("the archive ends inside a member")
        self.held += self.inflate.decompress(piece)
        self.at += len(piece) - len(self.inflate.unused_data)
        return True

    def line(self) -> bytes:
        while (end := self.held.find(b"\r\n")) < 0:
            if not self.more():
                raise ValueError("a header line has no end")
        line, self.held = self.held[:end], self.held[end + 2 :]
        return line

    def take(self, n: int) -> bytes:
        parts = [self.held]
        size = len(self.held)
        while size < n:
            self.held = b""
            if not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            parts.append(self.held)
            size += len(self.held)
        whole = b"".join(parts)
        self.held = whole[n:]
        return whole[:n]

    def end(self) -> int:
        while self.more():
            pass
        return self.at


def headers(reader: Member) -> dict[str, str]:
    fields = {}
    while line := reader.line():
        name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_archive(archive: bytes) -> Iterator[tuple[int | None, str, int, str, str, int | None, bytes]]:
    """Records of an archive: page id, URL, bytes and digest of the full payload, type, page referred to, stored payload.

    A wrong length or digest raises an error.
    """
    def page(field: str | None) -> int | None:
        number = (field or "").removeprefix(f"<{PAGE}").removesuffix(">")
        return int(number) if number else None

    for reader in members(archive):
        if not reader.more() or not reader.held and reader.inflate.eof:
            continue
        if reader.line() != b"WARC/1.1":
            raise ValueError("not a WARC record")
        fields = headers(reader)
        block = reader.take(int(fields["content-length"]))
        if reader.take(4) != b"\r\n\r\n" or f"sha256:{hashlib.sha256(block).hexdigest()}" != fields["warc-block-digest"]:
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        head, _, payload = block.partition(b"\r\n\r\n")
        length = int(head.lower().partition(b"content-length:")[2].split()[0])
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        if fields["warc-type"] == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"damaged payload in {fields['warc-record-id']}")
        yield page(fields["warc-record-id"]), fields["warc-target-uri"], length, digest, fields["warc-type"], page(fields.get("warc-refers-to")), payload


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> None:
    """Write a record per row of `pages` (page_id, url, html) to gzip archives in a new folder.

    A null page has an empty payload.  Of pages with equal payloads of at least 100 bytes, that with the smallest
    page_id is a response (so are repeated rows of it), and the others revisit it.  Pages without an id can't be
    referred to.
    """
    checkpoint_dir(pages.sparkSession)
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    digested = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    firsts = digested.filter(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = firsts.filter("n > 1 and first is not null").select("digest", "first").checkpoint()

    def records(rows):
        for page, url, html, digest, first in rows:
            yield (member(record(page, url, html.encode("utf-8", "surrogatepass"), digest, None if first == page else first, stamp)),)

    joined = digested.join(small_or_shuffled(firsts, 200_000), "digest", "left").select("page_id", "url", "html", "digest", "first")
    packed = map_rows(joined, records, {"member": "binary"})
    # Spark hands the bytes of a string to the file as they are.
    packed.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the archives in a folder, with the payload that it stores."""
    def records(rows):
        for (archive,) in rows:
            for page, url, size, digest, kind, refers_to, payload in read_archive(archive):
                yield page, size, digest, kind, refers_to, url, payload

    files = spark.read.format("binaryFile").load(folder).select("content")
    return map_rows(files, records, {"page_id": "long", "payload_bytes": "long", "payload_digest": "string", "record_type": "string", "refers_to": "long", "url": "string", "payload": "binary"})


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives into a new folder in the checkpoint folder, and read the records back."""
    archives = f"{checkpoint_dir(spark)}/warc-{uuid4().hex}"
    write_archives(read(spark, folder, "pages", "page_id", "url", "html"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
