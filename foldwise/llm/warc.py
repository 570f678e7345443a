"""Write pages as WARC archives and read them back.

Every record is a gzip member of its own. Pages whose payload another page has already are
stored as revisit records without the payload. The reader goes through an archive once: it
decompresses member by member, takes as many bytes as the content length says, and verifies
payload digests.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.session import work_dir

CHUNK_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
          "url string, digest_ok boolean, payload binary")


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed WARC record; a revisit keeps the HTTP header, which states the payload's length."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html); returns the archives' paths.

    ``folder`` is a URI or path that all executors reach. Of pages with equal payloads of at least
    ``least_revisit_bytes``, the one with the smallest id is a response and the others revisit it.
    A null html is an empty payload. A task that runs again writes another file; only the files of
    the tasks that counted are returned. Rows without an id are left out.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.filter("page_id IS NOT NULL").select("page_id", "url", payload.alias("html"),
                                                       F.sha1(payload.cast("binary")).alias("sha1"))
    # Equal pages meet by their keys alone; each payload then goes to its own page's task.
    keys = pages.filter(F.octet_length("html") >= least_revisit_bytes).select("page_id", "sha1")
    firsts = keys.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    revisits = keys.distinct().join(firsts, "sha1").filter("refers_to <> page_id")
    typed = pages.join(revisits, ["page_id", "sha1"], "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            out = out or files.open_output_stream(f"{root}/{name}", compression=None)
            for page_id, url, html, first in zip(batch.page_id, batch.url, batch.html, batch.refers_to):
                out.write(_record(page_id, url, html.encode(), None if pd.isna(first) else int(first)))
        if out:
            out.close()
            yield pd.DataFrame({"archive": [f"{folder.rstrip('/')}/{name}"]})

    return typed.select("page_id", "url", "html", "refers_to").mapInPandas(write, "archive string")


class Member:
    """Reads one gzip member of a stream, then gives back what follows it."""

    def __init__(self, stream, ahead: bytes):
        self.stream, self.ahead = stream, ahead
        self.unpacker, self.ready = zlib.decompressobj(31), b""

    def _more(self) -> bool:
        if self.unpacker.eof:
            return False
        packed = self.unpacker.unconsumed_tail or self.ahead or self.stream.read(CHUNK_BYTES)
        if packed is self.ahead:
            self.ahead = b""
        if not packed:
            raise ValueError("the archive ends within a record")
        self.ready += self.unpacker.decompress(packed, CHUNK_BYTES)
        return True

    def line(self) -> str:
        while b"\r\n" not in self.ready and self._more():
            pass
        line, _, self.ready = self.ready.partition(b"\r\n")
        return line.decode()

    def fields(self) -> dict[str, str]:
        found = {}
        while line := self.line():
            name, _, value = line.partition(":")
            found[name.lower()] = value.strip()
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces."""
        while size:
            if not self.ready and not self._more():
                raise ValueError("a record is shorter than its content length")
            piece, self.ready = self.ready[:size], self.ready[size:]
            size -= len(piece)
            yield piece

    def rest(self) -> bytes:
        """Read to the member's end; returns the compressed bytes after it."""
        while self._more():
            self.ready = b""
        return self.unpacker.unused_data + self.ahead


def read_records(stream) -> Iterator[dict]:
    """The records of one archive in order, as a dictionary of the columns in ``RECORD``."""
    ahead = stream.read(CHUNK_BYTES)
    while ahead:
        member = Member(stream, ahead)
        if not member.line().startswith("WARC/"):
            raise ValueError("a record doesn't begin with its version")
        head = member.fields()
        number = lambda field: int(head[field].strip("<>").rpartition(":")[2]) if field in head else None
        stored = int(head["content-length"])
        # The HTTP header is part of the block; its length is what it takes from the block.
        header = []
        while not header or header[-1]:
            header.append(member.line())
        stored -= sum(len(line.encode()) + 2 for line in header)
        length = next(int(l.partition(":")[2]) for l in header if l.lower().startswith("content-length:"))
        payload = b"".join(member.take(stored))
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        response = head["warc-type"] == "response"
        yield {
            "page_id": number("warc-record-id"), "payload_bytes": length, "payload_digest": digest,
            "record_type": head["warc-type"], "refers_to": number("warc-refers-to"),
            "url": head["warc-target-uri"], "payload": payload if response else None,
            "digest_ok": len(payload) == length and base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
            if response else None,
        }
        ahead = member.rest() or stream.read(CHUNK_BYTES)


def read_archives(archives: DataFrame, payloads: bool = True, batch_rows: int = 500) -> DataFrame:
    """The records of the archives whose paths are in column ``archive``.

    A revisit has no payload of its own; ``digest_ok`` tells whether a response's payload has the
    stated length and digest. Without ``payloads`` that column is left out. An archive that is cut
    off raises an error.
    """
    schema = RECORD if payloads else RECORD.removesuffix(", payload binary")
    columns = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = lambda rows: pd.DataFrame({c: pd.Series([r[c] for r in rows], dtype="Int64" if c == "refers_to" else None)
                                           for c in columns})
        for batch in batches:
            for path in batch.archive:
                files, name = fs.FileSystem.from_uri(path)
                rows = []
                with files.open_input_stream(name, compression=None) as stream:
                    for record in read_records(stream):
                        rows.append(record)
                        if len(rows) == batch_rows:
                            yield frame(rows)
                            rows = []
                if rows:
                    yield frame(rows)

    return archives.mapInPandas(read, schema)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages in the shared work folder and list the records read back from there."""
    archives = write_archives(spark.read.parquet(f"{tables}/pages.parquet"), work_dir(spark, "warc"))
    # The list of archives is written first, so that no archive is written again for a lost reader.
    written = archives.checkpoint()
    spread = written.repartition(max(1, written.count()))
    return read_archives(spread, payloads=False).drop("url")
