"""WARC archives of web pages: deduplicated writing, an index, and reads of selected records.

Each task writes the pages of its own partition, every record as a gzip member of its own, and returns the index
of what it wrote: archive, offset, length, URL and digest per record. An archive that a failed task leaves behind is in no index.
Readers choose records from the index, sort their byte ranges by place, join ranges that lie close together, and
fetch each with one read.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import Scratch, new_path, written

#: Payloads with fewer bytes are always stored again.
LEAST_SHARED = 1000
#: Bytes from which a task begins another archive.
ARCHIVE_BYTES = 1 << 30
#: Bytes of archives that one task reads, about.
TASK_BYTES = 32 << 20
#: Ranges closer than this are read together, up to so many bytes at once.
GAP, READ_BYTES = 64 << 10, 8 << 20

CRLF = "\r\n"
_HTTP = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"
_ID = "urn:x-page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _head(date: str) -> Column:
    """A record's header, with the HTTP header that opens its block."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    revisit = F.col("refers_to").isNotNull()
    page = lambda c: F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page("page_id")), F.lit(f"WARC-Date: {date}{CRLF}"),
        F.when(url.isNull(), "").otherwise(line("WARC-Target-URI", url)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", page("refers_to")), F.lit(f"WARC-Profile: {_PROFILE}{CRLF}"))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}"),
        line("Content-Length", (len(_HTTP) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))).cast("string")), F.lit(CRLF + _HTTP))


def _store(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root if "://" in root else root.replace(":/", ":///", 1))


def _writer(root: str):
    """Writes the records of a partition and gives an index row for each."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(root)
        file = None
        for batch in batches:
            places = []
            for value in batch.column("value"):
                if file is None or file.tell() >= ARCHIVE_BYTES:
                    if file:
                        file.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    store.create_dir(folder, recursive=True)
                    file = store.open_output_stream(f"{folder}/{name}", compression=None)
                record = gzip.compress(value.as_py(), 6, mtime=0)
                places.append((name, file.tell(), len(record)))
                file.write(record)
            if places:
                archive, offset, length = zip(*places)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "url", "digest")), pa.array(archive), pa.array(offset), pa.array(length)],
                                                 ["page_id", "url", "digest", "archive", "offset", "length"])
        if file:
            file.close()

    return write


def write_archives(pages: DataFrame, date: str = "2000-01-01T00:00:00Z", root: str | None = None) -> tuple[DataFrame, str]:
    """Write a record per row of ``pages(page_id, url, html)``; returns the index and the archives' folder.

    Of equal payloads of ``LEAST_SHARED`` bytes or more, the one with the largest ``page_id`` is stored as a response and
    the others are revisits of it. A null html is an empty payload, a null url is left out. Rows that repeat an
    id with that payload are responses alike. An empty table gives an empty index and no archive.
    """
    spark = pages.sparkSession
    root = root or new_path(spark, "warc")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                        F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).cast("long").alias("payload_bytes"))
    with Scratch(spark) as tables:
        kept = tables.written(rows.where(f"payload_bytes >= {LEAST_SHARED}").groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
                              .where("n > 1").select("digest", "kept"), "shared-payloads")
        records = rows.join(kept, "digest", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")))
        body = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise("")
        records = records.select("page_id", "url", "digest", F.concat(_head(date), body, F.lit(CRLF * 2)).cast("binary").alias("value"))
        index = written(records.mapInArrow(_writer(root), "page_id long, url string, digest string, archive string, offset long, length long"), "warc-index")
    return index, root


def _parsed(member: bytes) -> tuple:
    record = gzip.decompress(member).removesuffix(b"\r\n\r\n")
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split(CRLF)[1:])
    number = lambda name: int(x) if (x := fields.get(name, "").strip("<>").removeprefix(_ID)) else None
    payload = block.partition(b"\r\n\r\n")[2]
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} doesn't match its digest")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, digest, number("WARC-Refers-To"), payload


def _ranges(rows: Iterator[tuple]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Neighbouring records of one file that are worth a single read."""
    name, group = None, []
    for path, offset, length in rows:
        if group and (path != name or offset - sum(group[-1]) > GAP or offset + length - group[0][0] > READ_BYTES):
            yield name, group
            group = []
        name = path
        group.append((offset, length))
    if group:
        yield name, group


def read_records(chosen: DataFrame, root: str) -> DataFrame:
    """The records that ``chosen``, rows of the index, names: ``page_id, url, record_type, digest, refers_to, payload``.

    The payload of a revisit is empty. Each response is checked against its digest.
    """
    columns = ["page_id", "url", "record_type", "digest", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(root)
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for name, group in _ranges(rows):
            with store.open_input_file(f"{folder}/{name}") as file:
                data = file.read_at(sum(group[-1]) - group[0][0], group[0][0])
            found = [_parsed(data[at - group[0][0] : at - group[0][0] + length]) for at, length in group]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], columns)

    tasks = max(1, math.ceil((chosen.agg(F.sum("length")).first()[0] or 0) / TASK_BYTES))
    places = chosen.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return places.mapInArrow(read, "page_id long, url string, record_type string, digest string, refers_to long, payload binary")


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """Archive every page, read all records back and report what they hold."""
    index, root = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    read = written(read_records(index, root).select(
        "page_id", F.octet_length("payload").cast("long").alias("own_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to"), "records")
    first = read.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(F.max("own_bytes").alias("shared_bytes"))
    return read.join(first, "refers_to", "left").select("page_id", F.coalesce("shared_bytes", "own_bytes").alias("payload_bytes"),
                                                        "payload_digest", "record_type", "refers_to")
