"""Write web pages as WARC archives and read such archives record by record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardstick.llm.storage import new_file, new_folder, open_file, small_batches, store

CHUNK, END = 1 << 16, b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
          "payload_digest string, digest_ok boolean, payload binary")


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def pack_record(key, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One gzip member: a response with the page, or a revisit that names the response with the same payload."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + END
    digest = _digest(payload)
    if not revisit:
        block += payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{_ID}{quote(str(key), safe='')}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", digest), ("WARC-Block-Digest", _digest(block)),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=~-._")))
    if revisit:
        fields += [("WARC-Refers-To", f"<{_ID}{quote(str(refers_to), safe='')}>"), ("WARC-Profile", PROFILE)]
    head = "\r\n".join(["WARC/1.1", *(f"{name}: {value}" for name, value in fields)]).encode() + END
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + END) + packer.flush()


class _Member:
    """The bytes of one gzip member, unpacked as they are asked for."""

    def __init__(self, stream, data: bytes):
        self.stream, self.data, self.ready, self.unpack = stream, data, bytearray(), zlib.decompressobj(31)

    def more(self) -> None:
        if self.unpack.eof:
            raise EOFError("a record is longer than its gzip member")
        self.data = self.data or self.stream.read(CHUNK)
        if not self.data:
            raise EOFError("the archive ends within a record")
        self.ready += self.unpack.decompress(self.data)
        self.data = self.unpack.unused_data

    def head(self) -> dict[str, str]:
        """The fields up to the next empty line, with names in lower case."""
        while (end := self.ready.find(END)) < 0:
            self.more()
        lines = self.take(end + len(END))[:end].decode("utf-8", "replace").split("\r\n")
        return {"": lines[0]} | {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            self.more()
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out

    def rest(self) -> bytes:
        """What follows this member in the file, after reading it to its end."""
        while not self.unpack.eof:
            self.more()
        return self.data


def read_records(stream) -> Iterator[dict]:
    """The records of an archive, in order, holding one at a time.

    ``payload_digest`` is the hexadecimal SHA-1 that the record states, or that of the payload if it
    states none; ``digest_ok`` tells whether the digests that the record states of its block and of a
    payload of its own are right (null if it states none that can be checked). Raises EOFError where the archive is cut off, ValueError where a member is no
    record."""
    data = stream.read(CHUNK)
    while data:
        member = _Member(stream, data)
        fields = member.head()
        if not fields[""].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {fields[''][:60]!r}")
        block, http = member.take(int(fields["content-length"])), {}
        if member.take(len(END)) != END:
            raise ValueError("a record does not end where its length says")
        checks = [_agrees(fields.get("warc-block-digest"), block)]
        if fields.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(END)
            http = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("latin-1").split("\r\n")[1:])}
        revisit, stated = fields.get("warc-type") == "revisit", fields.get("warc-payload-digest", "").removeprefix("sha1:")
        stated = base64.b32decode(stated).hex() if len(stated) == 32 else stated.lower()
        own = None if revisit else hashlib.sha1(block).hexdigest()
        if not revisit:
            checks.append(_agrees(fields.get("warc-payload-digest"), block))
        checks = [c for c in checks if c is not None]
        yield {"record_id": _plain(fields.get("warc-record-id")), "record_type": fields.get("warc-type"),
               "target_uri": fields.get("warc-target-uri"), "refers_to": _plain(fields.get("warc-refers-to")),
               "payload_bytes": int(http.get("content-length", 0)) if revisit else len(block),
               "payload_digest": stated or own, "digest_ok": all(checks) if checks else None,
               "payload": None if revisit else block}
        data = member.rest() or stream.read(CHUNK)


def _agrees(stated: str | None, data: bytes) -> bool | None:
    """Whether ``data`` has the digest ``stated``, in base 32 or hexadecimal; null without one of a known kind."""
    kind, _, value = (stated or "").rpartition(":")
    kind = kind.lower().replace("-", "") or "sha1"
    if not value or kind not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        return None
    own = hashlib.new(kind, data).digest()
    return value.lower().rstrip("=") in (own.hex(), base64.b32encode(own).decode().lower().rstrip("="))


def _plain(identity: str | None) -> str | None:
    return unquote(identity.strip("<>").removeprefix(_ID)) if identity else None


def write_archives(pages: DataFrame, key: str, url: str, html: str, date: str = "2025-01-01T00:00:00Z",
                   shortest: int = 1000) -> DataFrame:
    """Write one record for each page; returns the archives as rows (``file``, ``records``).

    Of equal payloads of at least ``shortest`` bytes the page with the largest key becomes the
    response, the others revisit it. Null pages are empty payloads; rows with a null key are
    responses. Pages lie in the order of their keys within each archive."""
    small_batches(pages.sparkSession, 200)
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
                        F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    marks = store(rows.where((F.octet_length("payload") >= shortest) & F.col("key").isNotNull()).select("key", "digest"),
                  "payload-digests")
    last = store(marks.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count("*").alias("n")).where("n > 1"),
                 "repeated-payloads")
    revisits = marks.join(last, "digest").where("key != refers_to").select("key", "digest", "refers_to").distinct()
    folder = new_folder(pages.sparkSession, "archives")

    def write(batches):
        with new_file(folder, f"{TaskContext.get().partitionId():06d}.warc.gz") as (address, stream):
            count = 0
            for batch in batches:
                for record in batch.to_pylist():
                    stream.write(pack_record(record["key"], record["url"], record["payload"], record["refers_to"], date))
                    count += 1
        yield pa.RecordBatch.from_pylist([{"file": address, "records": count}])

    records = rows.join(revisits, ["key", "digest"], "left").select("key", "url", "payload", "refers_to")
    return store(records.sortWithinPartitions("key").mapInArrow(write, "file string, records long"), "archive-list")


def read_archives(archives: DataFrame, payload: bool = True) -> DataFrame:
    """All records of the archives in column ``file``, one task for each archive.

    Without ``payload`` that column is null, which spares its way from Python to Spark."""
    def read(batches):
        for batch in batches:
            for file in batch.column("file").to_pylist():
                with open_file(file) as stream:
                    part, size = [], 0
                    for record in read_records(stream):
                        size += len(record["payload"] or b"")
                        part.append(record if payload else record | {"payload": None})
                        if len(part) >= 500 or payload and size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(part, schema)
                            part, size = [], 0
                    if part:
                        yield pa.RecordBatch.from_pylist(part, schema)

    schema = pa.schema([(n, {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}.get(k, pa.string()))
                        for n, k in (x.split() for x in RECORD.split(", "))])
    return archives.select("file").repartition(max(1, archives.count())).mapInArrow(read, RECORD)
