"""Convert legacy ARC web archives to WARC.

An ARC file states its version and the fields of its record lines in its first block.
Records follow as one line of fields, the last of which is the length of the document
behind it.  The converter reads the records by these declared fields and lengths and
writes the WARC record that matches: with an identifier, an ISO date, a type, and digests.

Documents with equal payloads are stored once.  The earliest is a ``response``, later
ones are ``revisit`` records that refer to it.  To find them, only digests are compared;
the archives are read once for the digests and once to be written.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.tables import kept

RECORD_END = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Bytes that a task gathers before it hands rows on.
BATCH_BYTES = 4 << 20


def opened(content: bytes) -> io.BufferedIOBase:
    """The archive's bytes as a stream, unpacked on the way if they are gzipped."""
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """Offset, fields and document of every record behind the version block.

    Field names come from the version block, so both versions of the format, and files
    with other fields, are read alike.  An address may hold spaces; the other fields do not.
    A last record that is shorter than declared is marked as truncated.
    """
    names = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    offset = 0
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        if not line.strip():
            continue
        fields = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
        if line.startswith(b"filedesc:"):
            fields = line.decode("utf-8", "replace").split()
        if not fields[-1].isdigit():
            raise ValueError(f"no ARC record at offset {start}: {line[:80]!r}")
        length = int(fields[-1])
        document = stream.read(length)
        offset += len(document)
        if line.startswith(b"filedesc:"):
            names = document.decode("utf-8", "replace").splitlines()[1].split()
            continue
        yield {"offset": start, "document": document, "truncated": len(document) < length, **dict(zip(names, fields))}


def split_http(url: str, document: bytes) -> tuple[bytes, bytes]:
    """The HTTP head with its blank line, and the payload; no head for other documents."""
    if not url.lower().startswith(("http://", "https://")) or not document.startswith(b"HTTP/"):
        return b"", document
    ends = [(document.find(mark) + len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if mark in document]
    cut = min(ends, default=len(document))
    return document[:cut], document[cut:]


def record_id(source: str) -> str:
    """The identifier of the record at ``source``, the same in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source)}>"


def warc_record(source: str, record: dict, first: str | None) -> bytes:
    """The WARC form of an ARC record; ``first`` is the source of an equal, earlier payload."""
    url = record["URL"]
    head, payload = split_http(url, record["document"])
    date = record.get("Archive-date", "").ljust(14, "0")
    kind = "revisit" if first and first != source else "response" if head else "resource"
    block = head if kind == "revisit" else record["document"]
    lines = {
        "WARC-Type": kind,
        "WARC-Target-URI": url,
        "WARC-Date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        "WARC-Record-ID": record_id(source),
        "WARC-IP-Address": record.get("IP-address"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Truncated": "unspecified" if record["truncated"] else None,
        "WARC-Profile": REVISIT if kind == "revisit" else None,
        "WARC-Refers-To": record_id(first) if kind == "revisit" else None,
        "X-Source": source,
        "X-Refers-To-Source": first if kind == "revisit" else None,
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response" if head else record.get("Content-type"),
        "Content-Length": len(block),
    }
    text = "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None)
    return b"WARC/1.0\r\n" + text.encode() + b"\r\n" + block


def in_batches(rows: Iterator[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows with their sizes, put together up to ``BATCH_BYTES``."""
    held, size = [], 0
    for bytes_, row in rows:
        held.append(row)
        size += bytes_ + 200
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            yield path.as_py(), content.as_py() or b""


def converted(archives: DataFrame, least_bytes: int = 0) -> DataFrame:
    """One WARC record (``record``, bytes) per record of the ARC files ``path, content``.

    ``archives`` is what Spark's ``binaryFile`` source returns; packed files are unpacked.  Of
    records with equal payloads of ``least_bytes`` or more, that with the smallest path and
    offset keeps its payload.  A record's source is ``path#offset`` with 20 digits.  Null or
    empty content holds no records; a line that is no record line raises an error.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for path, content in files(batches):
                for record in arc_records(opened(content)):
                    payload = split_http(record["URL"], record["document"])[1]
                    if len(payload) >= least_bytes:
                        yield 0, (digest(payload), f"{path}#{record['offset']:020d}")

        yield from in_batches(rows(), pa.schema([("digest", pa.string()), ("source", pa.string())]))

    seen = archives.select("path", "content").mapInArrow(digests, "digest string, source string")
    firsts = seen.groupBy("digest").agg(F.min("source").alias("first"), F.count("*").alias("records"))
    repeated = kept(firsts.where("records > 1").select("digest", "first"), "repeated_payloads")

    def read_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for path, content in files(batches):
                for record in arc_records(opened(content)):
                    document = record.pop("document")
                    source = f"{path}#{record['offset']:020d}"
                    payload = split_http(record["URL"], document)[1]
                    fields = [(k, str(v)) for k, v in record.items() if k not in ("offset", "truncated")]
                    yield len(document), (source, digest(payload), document, record["truncated"], fields)

        text = pa.string()
        yield from in_batches(rows(), pa.schema([("source", text), ("digest", text), ("document", pa.binary()), ("truncated", pa.bool_()), ("fields", pa.map_(text, text))]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                    record = {"document": row["document"], "truncated": row["truncated"], **dict(row["fields"])}
                    data = warc_record(row["source"], record, row["first"])
                    yield len(data), (data,)

        yield from in_batches(rows(), pa.schema([("record", pa.binary())]))

    records = archives.select("path", "content").mapInArrow(
        read_again, "source string, digest string, document binary, truncated boolean, fields map<string,string>"
    )
    return records.join(repeated, "digest", "left").mapInArrow(write, "record binary")


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``record`` as gzipped WARC files into the new folder ``path``, one per task.

    Spark's text writer puts bytes out as they are, and the end mark of a record is its
    line separator.
    """
    lines = records.select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict, bytes]]:
    """Header fields and block of every record, read by their declared lengths."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record: {line[:80]!r}")
        header = {}
        while (line := stream.readline().decode("utf-8", "replace").rstrip("\r\n")) != "":
            name, _, value = line.partition(":")
            header[name] = value.strip()
        yield header, stream.read(int(header["Content-Length"]))


def read_warc(archives: DataFrame) -> DataFrame:
    """Source, type, digest, payload length and reference of the records of WARC files.

    Digest and length of a stored payload are taken from its bytes; those of a revisit, which
    has none, from its header.  ``archives`` has ``path, content`` as from ``binaryFile``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for _, content in files(batches):
                for header, block in warc_records(opened(content)):
                    size, sha1 = int(header.get("X-Payload-Length", 0)), header.get("WARC-Payload-Digest", "").removeprefix("sha1:")
                    if header["WARC-Type"] != "revisit":
                        payload = split_http(header.get("WARC-Target-URI", ""), block)[1]
                        size, sha1 = len(payload), digest(payload)
                    yield 0, (header.get("X-Source"), header["WARC-Type"], sha1, size, header.get("X-Refers-To-Source"), header.get("WARC-Target-URI"), header.get("WARC-Date"), header.get("WARC-Record-ID"))

        names = ["source", "record_type", "payload_digest", "payload_bytes", "refers_to_source", "url", "date", "record_id"]
        yield from in_batches(rows(), pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names]))

    schema = "source string, record_type string, payload_digest string, payload_bytes bigint, refers_to_source string, url string, date string, record_id string"
    return archives.select("path", "content").mapInArrow(read, schema)
