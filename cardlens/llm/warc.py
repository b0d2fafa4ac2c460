"""Web archives (WARC 1.1): write pages, with repeated payloads as revisits, and read the records back.

A payload may hold the text that opens a record. The reader therefore lists every place that could
open one together with the place where that record would end, and keeps only places that a chain of
such links reaches from the start of the file.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.common import broadcast_if_small, stored, table
from cardlens.session import checkpoint_dir

OPENING = re.compile(rb"WARC/1\.[01]\r\n")
LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)", re.IGNORECASE)
BLANK = b"\r\n\r\n"
RECORDS_PER_FILE = 5_000


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1: every five hexadecimal digits make four of base 32."""
    hexadecimal = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))


def _page_of(field: str) -> Column:
    return F.regexp_extract(F.col("header")[field], r"<urn:page:(-?\d+)>", 1).try_cast("long")


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``html``) to text files in ``path``.

    Of rows with equal payloads, those with the smallest ``page_id`` are responses; the others are revisits
    that hold only the HTTP header and name the response. Null pages count as empty, null URLs too. Line
    breaks in URLs become blanks. Rows with a null ``page_id`` count after all others.
    """
    payload = F.coalesce("html", F.lit(""))
    digests = stored(pages.select("page_id", base32_sha1(payload.cast("binary")).alias("_digest")))
    firsts = digests.groupBy("_digest").agg(F.min("page_id").alias("_first"))
    repeats = digests.join(firsts, "_digest").where(~F.col("page_id").eqNullSafe(F.col("_first")))
    repeats = repeats.select(F.col("page_id").alias("_page"), F.col("_digest").alias("_repeated"), "_first").distinct()
    repeats = broadcast_if_small(repeats)  # few repeats: the pages stay where they are
    digest = base32_sha1(payload.cast("binary"))
    rows = pages.withColumn("_digest", digest).join(
        repeats, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("_digest") == F.col("_repeated")), "left"
    )
    revisit = F.col("_first").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(payload).cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(payload))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " "),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("_digest")),
        "WARC-Refers-To": F.when(revisit, _record_id("_first")),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]  # null fields are left out
    record = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), block)
    rows.select(record).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def record_starts(content: bytes) -> list[tuple[int, int, int]]:
    """Start, block start and block end of each record that the chain from the file's start reaches.

    Places that look like the start of a record but lie inside a payload are not reached. A file whose
    chain ends before the file does is damaged and raises an error; an empty file has no records.
    """
    starts, blocks, ends = [], [], []
    for m in OPENING.finditer(content):
        header_end = content.find(BLANK, m.start())
        length = LENGTH.search(content, m.start(), header_end) if header_end >= 0 else None
        if length:
            starts.append(m.start())
            blocks.append(header_end + 4)
            ends.append(header_end + 4 + int(length[1]))
    n = len(starts)
    at = np.array([*starts, len(content)], np.int64)
    successor = np.minimum(np.array([*ends, len(content)], object) + 4, len(content) + 1).astype(np.int64)
    successor[-1] = len(content)
    jump = np.searchsorted(at, successor).clip(0, n)
    lost = at[jump] != successor
    jump = np.append(np.where(lost, n + 1, jump), n + 1)  # n: the end of the file; n + 1: nowhere
    reached = np.zeros(n + 2, bool)
    reached[0] = at[0] == 0
    for _ in range(max(1, n).bit_length() + 1):
        reached[jump[reached]] = True
        jump = jump[jump]
    if content and not (reached[n] and reached[0]):
        raise ValueError("the chain of records doesn't reach the end of the archive")
    return [(starts[i], blocks[i], ends[i]) for i in np.flatnonzero(reached[:n])]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the uncompressed archives in ``path``.

    Columns: ``file``, ``position``, ``header`` (field names in lower case), ``http`` (header lines of the
    response) and ``payload``. Each file is read by one task as a whole, so files should stay below some hundred MB,
    as :func:`write_warc` makes them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, held in zip(batch.column(0), batch.column(1)):
                content = held.as_py()
                records = record_starts(content)
                for k in range(0, len(records), 1000):
                    yield parsed(name.as_py(), content, records[k : k + 1000])

    def parsed(name: str, content: bytes, records: list[tuple[int, int, int]]) -> pa.RecordBatch:
        out = []
        for start, block, end in records:
            lines = content[start : block - 4].decode("utf-8", "replace").split("\r\n")[1:]
            header = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
            http, _, payload = content[block:end].partition(BLANK)
            out.append((name, start, list(header.items()), http.decode("latin-1"), payload))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    schema = pa.schema(
        [
            ("file", pa.string()),
            ("position", pa.int64()),
            ("header", pa.map_(pa.string(), pa.string())),
            ("http", pa.string()),
            ("payload", pa.binary()),
        ]
    )
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, "file string, position long, header map<string, string>, http string, payload binary")


def page_archive_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each record."""
    path = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    write_warc(table(spark, sf_dir, "pages"), path)
    records = read_warc(spark, path)
    response = F.col("header")["warc-type"] == "response"
    full_length = F.regexp_extract("http", r"(?i)content-length: *(\d+)", 1).cast("long")
    return records.select(
        _page_of("warc-record-id").alias("page_id"),
        F.when(response, F.octet_length("payload").cast("long")).otherwise(full_length).alias("payload_bytes"),
        F.when(response, base32_sha1(F.col("payload")))
        .otherwise(F.regexp_extract(F.col("header")["warc-payload-digest"], "sha1:(.*)", 1))
        .alias("payload_digest"),
        F.col("header")["warc-type"].alias("record_type"),
        _page_of("warc-refers-to").alias("refers_to"),
    )
