"""WARC archives with an index, and reads of selected records by coalesced byte ranges.

Every task writes one gzip-per-record archive and returns an index row per record: archive,
offset, length, URL and payload digest.  Readers start from the index alone: selected
records are sorted by place, near neighbours are fetched in one read, and each record is
unpacked from its own slice.

Archive names are new for every attempt, so a retried task never overwrites another's file;
the index lists only the files of attempts that counted.  The storage must be one that
pyarrow's file systems open (local, HDFS, S3, GCS).

A null payload is stored as an empty one, a null URL as a record without a target URI.  Rows
that repeat a page_id are records of their own.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelvox.llm.common import store_table
from reelvox.operators.joins import salted_join
from reelvox.session import fresh_dir

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
READ_BYTES, GAP_BYTES, BLOCK_BYTES = 8 << 20, 64 << 10, 64 << 20
INDEX = "page_id long, archive string, offset long, length long, url string, digest string"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def mark_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(page_id, url, payload, digest, refers_to): copies refer to the smallest page_id with their payload."""
    records = pages.select("page_id", "url", F.coalesce(F.encode("html", "utf-8"), F.lit(b"")).alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    long_enough = F.octet_length("payload") >= min_bytes
    repeated = (records.where(long_enough).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (salted_join(records, repeated, "digest", "left")
            .withColumn("refers_to", F.when(F.col("first_id") < F.col("page_id"), F.col("first_id")))
            .select("page_id", "url", "payload", "digest", "refers_to"))


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    revisit = refers_to is not None
    http = HTTP % len(payload)
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, date: datetime | None = None) -> DataFrame:
    """Write a record per page below ``folder`` and return the stored index."""
    spark = pages.sparkSession
    folder = folder or fresh_dir(spark, "warc")
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, place, archive = None, 0, ""
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        try:
            for batch in batches:
                index = []
                for page_id, url, payload, digest, refers_to in batch.itertuples(index=False):
                    if out is None or place >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        archive, place = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{base}/{archive}", compression=None)
                    ids = [None if x is None else int(x) for x in (page_id, refers_to)]
                    member = gzip.compress(_record(ids[0], url, bytes(payload), digest, ids[1], stamp), 4, mtime=0)
                    out.write(member)
                    index.append((ids[0], f"{folder}/{archive}", place, len(member), url, digest))
                    place += len(member)
                if index:
                    yield _frame(index, INDEX)
        finally:
            if out is not None:
                out.close()

    # Ids travel as text: pandas would turn a column of numbers and nulls into floats.
    records = mark_revisits(pages).withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    return store_table(records.mapInPandas(write, INDEX), "warc-index")


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    fields = [f.split(" ") for f in schema.split(", ")]
    frame = pd.DataFrame(rows, columns=[name for name, _ in fields], dtype=object)
    return frame.astype({name: "Int64" for name, kind in fields if kind == "long"})


def _parse(member: bytes, with_payload: bool) -> tuple:
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    revisit = fields["WARC-Type"] == "revisit"
    size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"),
            size, digest, payload if with_payload and not revisit else None)


RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` lists, any selection of its rows, read back from their archives.

    The digest of a response is computed from the payload read. A revisit stores no payload;
    its size and digest are those its headers state.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            run = []
            for place in batch.itertuples(index=False):
                if run and (place.archive != run[0].archive
                            or place.offset > run[-1].offset + run[-1].length + GAP_BYTES
                            or place.offset + place.length > run[0].offset + READ_BYTES):
                    yield _frame(_slices(run, with_payload), RECORDS)
                    run = []
                run.append(place)
            if run:
                yield _frame(_slices(run, with_payload), RECORDS)

    placed = index.select("archive", "offset", "length")
    # A task for every block: the rows of an index are too small to tell how much is to be read.
    blocks = placed.select("archive", F.floor(F.col("offset") / BLOCK_BYTES)).distinct().count()
    placed = placed.repartitionByRange(max(blocks, 1), "archive", "offset")
    return placed.sortWithinPartitions("archive", "offset").mapInPandas(fetch, RECORDS)


def _slices(run: list, with_payload: bool) -> list[tuple]:
    """Read the whole range of neighbouring records at once and unpack each from its slice."""
    store, path = fs.FileSystem.from_uri(run[0].archive)
    first, last = run[0].offset, run[-1].offset + run[-1].length
    with store.open_input_file(path) as source:
        data = source.read_at(last - first, first)
    return [_parse(data[p.offset - first:p.offset - first + p.length], with_payload) for p in run]
