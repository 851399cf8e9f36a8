"""Web pages as WARC archives with an index, and reads of single records by their place.

Every record is a gzip member of its own, so it can be read alone. Tasks write the
archives straight to storage and return the index: file, offset, length, URL and
digest of each record. Readers choose records in the index first; their places are
then sorted, and neighbouring ones are fetched in one read.
"""

from __future__ import annotations

import base64
import datetime as dt
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrid.llm.storage import Workspace

INDEX = ("page_id string, record_type string, refers_to string, url string, payload_digest string, "
         "file string, offset long, length long")
RECORD = ("page_id string, url string, record_type string, refers_to string, payload_bytes long, "
          "payload_digest string, payload binary")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 1 << 30   # a new archive begins after this size
READ_BYTES = 8 << 20   # most bytes of one read, unless a record is longer
TASK_BYTES = 32 << 20  # archive bytes that one task reads
READ_GAP = 64 << 10    # bytes between two records that are rather read than skipped


def header_text(value: str) -> str:
    """``value`` in one header line: control characters are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in value)


def record_bytes(page_id: str | None, url: str | None, digest: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record. A revisit holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else header_text(page_id)}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {header_text(url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{header_text(refers_to)}>", f"WARC-Profile: {REVISIT}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The columns of ``RECORD`` from a record's bytes; a response whose payload doesn't fit its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    page, response = fields["WARC-Record-ID"][len("<urn:page:"):-1], fields["WARC-Type"] == "response"
    if not version.startswith("WARC/") or response and len(payload) != length:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return dict(page_id=page or None, url=fields.get("WARC-Target-URI"), record_type=fields["WARC-Type"],
                refers_to=None if response else fields["WARC-Refers-To"][len("<urn:page:"):-1],
                payload_bytes=length, payload_digest=digest, payload=payload if response else None)


def with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, url, payload, payload_digest, refers_to) of ``pages``.

    Payloads are compared by SHA-256. Shorter ones get keys of their own, so they
    never meet in one task.
    """
    payload = F.coalesce("html", F.lit(""))
    same = F.when(F.octet_length("payload") >= min_bytes, F.sha2("payload", 256))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("same", same)
    latest = (rows.where("same is not null").groupBy("same").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    alone = F.concat_ws("-", F.lit("alone"), F.col("page_id").cast("string"), F.xxhash64("url").cast("string"))
    return (rows.withColumn("same", F.coalesce("same", alone)).join(latest, "same", "left")
            .select(F.col("page_id").cast("string"), "url", "payload", F.sha1("payload").alias("payload_digest"),
                    F.when(~F.col("latest").eqNullSafe(F.col("page_id")), F.col("latest").cast("string")).alias("refers_to")))


def write_archives(pages: DataFrame, min_revisit_bytes: int = 1000, date: dt.datetime | None = None) -> tuple[DataFrame, str]:
    """Write a record for each row of ``pages`` (page_id, url, html); return the index and the archives' folder.

    The payload is the html as UTF-8, empty for null. Of pages with equal payloads
    of at least ``min_revisit_bytes``, the one with the largest page_id holds the
    payload; the others are revisits that refer to it. A row that repeats that
    page_id holds the payload too. Rows without a page_id come last in this order.

    The archives lie in the shared checkpoint folder, whose scheme PyArrow must
    be able to open. A task that runs again writes new files, and the index names
    only those of the run that succeeded.
    """
    work = Workspace(pages.sparkSession, "warc")
    folder = f"{work.root}/archives"
    storage, path = FileSystem.from_uri(folder)
    storage.create_dir(path, recursive=True)
    written = f"{date or dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    schema = pa.schema([(x.split()[0], pa.int64() if x.endswith("long") else pa.string()) for x in INDEX.split(", ")])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = FileSystem.from_uri(folder)
        out, file, offset = None, None, 0
        for batch in batches:
            index = []
            for row in range(batch.num_rows):
                page, url, payload, digest, refers_to = (column[row].as_py() for column in batch.columns)
                if out is None or offset >= FILE_BYTES:
                    if out:
                        out.close()
                    file, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = storage.open_output_stream(f"{root}/{file}", compression=None)
                packed = zlib.compress(record_bytes(page, url, digest, payload.encode(), refers_to, written), 1, 31)
                out.write(packed)
                index.append((page, "response" if refers_to is None else "revisit", refers_to, url, digest, file, offset, len(packed)))
                offset += len(packed)
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*index), schema)], schema=schema)
        if out:
            out.close()

    return work.keep(with_revisits(pages, min_revisit_bytes).mapInArrow(write, INDEX)), folder


def joined_ranges(places: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Sorted (file, offset, length) as runs that are worth one read each."""
    file, run = None, []
    for name, offset, length in places:
        if run and (name != file or offset - sum(run[-1]) > READ_GAP or offset + length - run[0][0] > READ_BYTES):
            yield file, run
            run = []
        file = name
        run.append((offset, length))
    if run:
        yield file, run


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records at the places (file, offset, length) of ``selected``, rows of an index, with their payloads.

    A revisit has no payload of its own, but its length and digest. The rows are
    dealt out by place, so each task reads stretches of few files in order.
    """
    schema = pa.schema([("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = FileSystem.from_uri(folder)
        places = (place for batch in batches for place in zip(*(column.to_pylist() for column in batch.columns)))
        name, source = None, None
        for file, run in joined_ranges(places):
            if file != name:
                name, source = file, storage.open_input_file(f"{root}/{file}")
            begin = run[0][0]
            data = source.read_at(sum(run[-1]) - begin, begin)
            rows, size = [], 0
            for at, length in run:
                rows.append(parse_record(zlib.decompress(data[at - begin:at - begin + length], 31)))
                size += len(rows[-1]["payload"] or b"")
                if size > READ_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    tasks = 1 + (selected.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    places = (selected.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
              .sortWithinPartitions("file", "offset"))
    return places.mapInArrow(read, RECORD)
