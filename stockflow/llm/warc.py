"""Web archives (WARC 1.1): one gzip member per record, duplicates as revisits.

Every task writes its pages to one archive in shared storage and archives are
read back one per task, record by record, so neither side holds more than a
record and a buffer.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.shared import stored, text_or_empty

#: Payloads from this many bytes on are stored once; smaller ones always in full.
LEAST_REVISIT = 1000

READ_BYTES = 1 << 16
BLANK = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Record id of a page without an id.
NO_ID = 1 << 127

RECORDS = ("page_id long, url string, record_type string, payload_bytes long, "
           "payload_digest string, refers_to long, payload binary")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive the pages under ``folder`` (a URI all executors can write): path per file.

    The payload is the html in UTF-8, null as the empty page.  Of equal
    payloads of at least LEAST_REVISIT bytes the page with the largest page_id
    becomes a response and the others revisits of it.  Rows that repeat a
    page_id are archived one by one; of equal ones both are responses.  Files
    of failed attempts stay behind under names that no result mentions.
    """
    pages = (pages.select("page_id", "url", text_or_empty("html").alias("html"))
             .withColumn("digest", F.sha1("html")))
    repeated = (pages.filter(F.octet_length("html") >= LEAST_REVISIT)
                .groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                .filter("n > 1").drop("n"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    original, page_id = (i and int(i) for i in (row.original, row.page_id))
                    out.write(record(page_id, row.url, row.html.encode(), date,
                                     None if original == page_id else original))
        yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    # As text, since pandas rounds long numbers in a column that also has nulls.
    ids = {name: F.col(name).cast("string") for name in ("page_id", "original")}
    return stored(pages.join(repeated, "digest", "left").drop("digest").withColumns(ids)
                  .mapInPandas(write, "path string"))


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives named in ``files.path``, digests verified.

    payload_bytes and payload_digest (hex SHA-1) are those of the whole
    payload for revisits too, whose own payload is null.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        for batch in batches:
            for path in batch["path"]:
                source, place = FileSystem.from_uri(path)
                with source.open_input_stream(place, compression=None) as stream:
                    rows, held = [], 0
                    for *fields, payload in map(parse_record, members(stream)):
                        rows.append([*fields, payload if with_payload else None])
                        held += len(payload or b"") if with_payload else 100
                        if held > 1 << 24:
                            yield pd.DataFrame(rows, columns=names, dtype=object).astype(IDS)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=names, dtype=object).astype(IDS)

    found = files.mapInPandas(read, RECORDS)
    return found if with_payload else found.drop("payload")


#: Long columns that may be null.
IDS = {"page_id": "Int64", "refers_to": "Int64"}


def record(page_id: int | None, url: str | None, payload: bytes, date: str,
           refers_to: int | None = None) -> bytes:
    """One page as a gzip member: a response, or a revisit of ``refers_to`` without payload."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d" % len(payload)) + BLANK
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else " ".join(url.split()),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head.items() if v is not None)]
    zipper = zlib.compressobj(wbits=31)
    return (zipper.compress("\r\n".join(lines).encode() + BLANK + block + BLANK)
            + zipper.flush())


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The gzip members of a stream one after the other, read in small parts."""
    data = stream.read(READ_BYTES)
    while data:
        unzip, parts = zlib.decompressobj(wbits=31), []
        while not unzip.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(unzip.decompress(data))
            data = unzip.unused_data or stream.read(READ_BYTES)
        yield b"".join(parts)


def parse_record(raw: bytes) -> tuple:
    """The fields of RECORDS; raises ValueError if framing or a digest is wrong."""
    head = _headers(raw)
    start = raw.index(BLANK) + len(BLANK)
    stop = start + int(head["content-length"])
    block = raw[start:stop]
    if raw[stop:] != BLANK or _digest(block) != head["warc-block-digest"]:
        raise ValueError(f"damaged record {head['warc-record-id']}")
    revisit = head["warc-type"] == "revisit"
    payload = None if revisit else block[block.index(BLANK) + len(BLANK):]
    if not revisit and _digest(payload) != head["warc-payload-digest"]:
        raise ValueError(f"damaged payload in {head['warc-record-id']}")
    digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
    return (_page_id(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"],
            int(_headers(block)["content-length"]), digest,
            _page_id(head["warc-refers-to"]) if revisit else None, payload)


def _headers(raw: bytes) -> dict[str, str]:
    lines = raw[:raw.index(BLANK)].decode().split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None) -> str:
    """A URN that carries the page's id."""
    number = NO_ID if page_id is None else page_id % (1 << 64)
    return f"<{uuid.UUID(int=number).urn}>"


def _page_id(record_id: str) -> int | None:
    number = uuid.UUID(record_id.strip("<>")).int
    if number == NO_ID:
        return None
    return number - (1 << 64) if number >> 63 else number
