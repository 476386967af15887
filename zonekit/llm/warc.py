"""WARC archives of web pages: written and read by many tasks, each record a gzip
member of its own.

A page whose payload another page already has becomes a ``revisit`` record: it keeps
the HTTP headers with the payload's length and digest and names the page that holds
it.  A reader goes through a file once, inflating as it reads, cuts records by their
content length and checks every digest; it never holds more than one record.

Files are written through Arrow's file systems, so the folder may be any address
those know (a local path, ``file://``, ``hdfs://``, ``s3://`` and others).
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import written
from .selection import with_ids

#: Smaller payloads are stored again rather than referred to.
LEAST_REVISITED = 100
_CHUNK = 1 << 20
_END = b"\r\n\r\n"
_RECORD = "urn:x-page:"
_SCHEMA = "id long, record_type string, refers_to long, target_uri string, payload_bytes long, payload_digest string"


class DamagedRecord(ValueError):
    """A record is cut short or does not match its digest."""


def _head(first: str, fields: dict) -> bytes:
    """A first line and header lines; line ends inside a value are percent-encoded."""
    lines = [first, *(f"{k}: {str(v).replace(chr(13), '%0D').replace(chr(10), '%0A')}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode() + _END


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def record(page: int, url: str | None, payload: bytes, refers_to: int | None, written_at: str) -> bytes:
    """One compressed record."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    head = _head(
        "WARC/1.1",
        {
            "WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<{_RECORD}{page}>",
            "WARC-Date": written_at,
            "WARC-Target-URI": url,
            "WARC-Refers-To": None if refers_to is None else f"<{_RECORD}{refers_to}>",
            "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
            "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        },
    )
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(head + block + _END) + deflate.flush()


def members(stream) -> Iterator[bytes]:
    """The content of each gzip member of a stream, inflated chunk by chunk."""
    inflate, parts, rest = zlib.decompressobj(31), [], b""
    while chunk := rest or stream.read(_CHUNK):
        parts.append(inflate.decompress(chunk))
        rest = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts = zlib.decompressobj(31), []
    if parts:
        raise DamagedRecord("the file ends inside a record")


def read_records(stream) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and payload of each record; revisits have no payload."""
    for content in members(stream):
        head, _, rest = content.partition(_END)
        fields = _fields(head)
        size = int(fields["Content-Length"])
        block = rest[:size]
        if rest[size:] != _END or f"sha256:{hashlib.sha256(block).hexdigest()}" != fields["WARC-Block-Digest"]:
            raise DamagedRecord(f"{fields['WARC-Record-ID']}: the block is not what was written")
        http, _, payload = block.partition(_END)
        if fields["WARC-Type"] == "response" and f"sha256:{hashlib.sha256(payload).hexdigest()}" != fields["WARC-Payload-Digest"]:
            raise DamagedRecord(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
        yield fields, _fields(http), payload


def _write(frames: Iterator[pd.DataFrame], folder: str, written_at: str) -> Iterator[pd.DataFrame]:
    """One archive per task attempt; only files that a finished task names are read."""
    store, root = FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}.warc.gz"
    n = 0
    with store.open_output_stream(f"{root}/{name}", compression=None) as out:
        for frame in frames:
            for page, url, html, refers_to in frame.itertuples(index=False):
                payload = (html or "").encode()
                out.write(record(page, url, payload, None if pd.isna(refers_to) else int(refers_to), written_at))
                n += 1
    yield pd.DataFrame({"file": [f"{folder}/{name}"], "records": [n]})


def write_archives(pages: DataFrame, folder: str, written_at: str, id_col: str = "page_id") -> DataFrame:
    """Archive ``pages(id_col, url, html)`` under ``folder``; returns ``(file, records)``.

    Of pages with equal payloads of at least ``LEAST_REVISITED`` bytes, the one with
    the smallest id holds the payload.  A NULL payload is an empty one, a NULL URL is
    left out.  Rows without an id are not archived.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), "url", "html").where("id is not null")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = written(
        rows.where(F.length(payload) >= LEAST_REVISITED).select("id", F.sha2(payload, 256).alias("digest")), "digests"
    )
    held = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(held, "digest").where("id <> refers_to").select("id", "refers_to").distinct()
    rows = with_ids(rows, written(revisits, "revisits"), "left").select("id", "url", "html", "refers_to")
    files = rows.mapInPandas(partial(_write, folder=folder, written_at=written_at), "file string, records long")
    return written(files, "archives")


def _read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in _SCHEMA.split(", ")]
    number = lambda name: int(name.strip("<>").removeprefix(_RECORD)) if name else None
    for file in (f for frame in frames for f in frame["file"]):
        store, path = FileSystem.from_uri(file)
        found = []
        with store.open_input_stream(path, compression=None) as stream:
            for fields, http, payload in read_records(stream):
                refers_to = number(fields.get("WARC-Refers-To"))
                found.append(
                    (
                        number(fields["WARC-Record-ID"]),
                        fields["WARC-Type"],
                        refers_to,
                        fields.get("WARC-Target-URI"),
                        len(payload) if refers_to is None else int(http["Content-Length"]),
                        fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                    )
                )
                if len(found) == 10_000:
                    yield pd.DataFrame(found, columns=columns).astype({"refers_to": "Int64"})
                    found = []
        yield pd.DataFrame(found, columns=columns).astype({"refers_to": "Int64"})


def read_archives(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``(id, record_type, refers_to, target_uri, payload_bytes, payload_digest)`` of each
    record in ``files(file)``, a file per task.  Raises ``DamagedRecord`` if one is not
    what was written."""
    return files.select("file").repartition(max(1, files.count())).mapInPandas(_read, _SCHEMA)
