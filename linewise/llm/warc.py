"""Writes web pages as WARC archives and reads such archives back in parallel.

An archive is a chain of records, each as long as its header says. Reading one
in parallel starts anywhere, so tasks split it wherever the text ``WARC/1.0``
ends a line, which may also stand inside a page. Every piece is a candidate
record and names the offset of its successor. Pointer jumping from the start
of the file then finds the records that the chain really reaches; all other
pieces belong to the payload of the record before them.

Pages with the same payload are stored once: later ones become *revisit*
records that refer to the first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.tables import read_table, stored
from linewise.session import fresh_work_dir

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
# Smaller payloads are not worth a reference.
LEAST_REVISITED = 100


def archive_records(pages: DataFrame) -> DataFrame:
    """One WARC record per page, as ``record``.

    ``pages`` has ``page_id``, ``url`` and ``html``. A null page has an empty
    payload. Among pages with equal payloads of at least
    :data:`LEAST_REVISITED` bytes, those with the smallest id are responses
    and the others revisit it. A page without an id is a response.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("digest"),
                         F.octet_length(payload).alias("size"))
    # Only payloads that repeat take part in the join.
    repeated = stored(pages.where(F.col("size") >= LEAST_REVISITED).groupBy("digest")
                      .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null")
                      .select("digest", "first_id"), "warc")
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False))

    def field(name: str, value: Column | str) -> Column:
        # A field without a value is left out.
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n")), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(BREAK))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    header = F.concat(
        F.lit(MAGIC), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        # A line break in a URL would end the field.
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), "first_id", F.lit(">")))),
        field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        field("Content-Type", "application/http; msgtype=response"),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    return pages.join(repeated, "digest", "left").select(F.concat(header, block).alias("record"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes the pages as WARC files into the new folder ``path``, one per task."""
    archive_records(pages).write.option("lineSep", BREAK).text(path)


def _parsed(piece: Column) -> list[Column]:
    """The fields of a record from the text after its first line, and whether the text holds all of it."""
    head = F.substring_index(piece, BREAK, 1)

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))

    length = field("Content-Length").try_cast("long")
    start = F.octet_length(head) + len(BREAK)
    block = F.substring(piece.cast("binary"), start + 1, F.least(length, F.lit((1 << 31) - 1)).cast("int"))
    http = F.substring_index(F.substring(piece, F.length(head) + len(BREAK) + 1, F.lit(1 << 16)), BREAK, 1)
    payload = F.substring(block, F.octet_length(http) + len(BREAK) + 1, F.octet_length(block))
    page = r"^<urn:page:(-?\d+)>$"
    revisit = F.lower(field("WARC-Type")) == "revisit"
    return [
        F.lower(field("WARC-Type")).alias("record_type"),
        F.regexp_extract(field("WARC-Record-ID"), page, 1).try_cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        F.regexp_extract(field("WARC-Refers-To"), page, 1).try_cast("long").alias("refers_to"),
        F.when(revisit, F.regexp_extract(http, r"(?im)^Content-Length:[ \t]*(\d+)", 1).try_cast("long"))
        .otherwise(F.octet_length(payload)).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index(field("WARC-Payload-Digest"), ":", -1)).otherwise(F.sha2(payload, 256)).alias("payload_digest"),
        # Length of the whole record with its first line and the break after it.
        (len(MAGIC) + start + length + len(BREAK)).alias("record_bytes"),
    ]


def _reached(pieces: pa.Table) -> pa.Table:
    """The pieces of one file with the row of the record that each belongs to."""
    pieces = pieces.sort_by([("block", "ascending"), ("row", "ascending")])
    size = np.asarray(pieces["piece_bytes"]).astype(np.int64) + len(MAGIC)
    # The text before the first magic is a piece too, so each starts after one.
    offset = np.cumsum(size) - size - len(MAGIC)
    following = offset + np.asarray(pieces["record_bytes"].fill_null(0)).astype(np.int64)
    n = len(offset)
    # The last place stands for the end of the chain.
    jump = np.searchsorted(offset, following)
    jump = np.append(np.where((jump < n) & (offset[np.minimum(jump, n - 1)] == following) & (following > offset), jump, n), n)
    reached = np.zeros(n + 1, bool)
    reached[1 if n > 1 and offset[1] == 0 else n] = True
    while True:
        before = reached.sum()
        reached[jump[reached]] = True
        if reached.sum() == before:
            break
        jump = jump[jump]
    owner = np.cumsum(reached[:n]) - 1
    rows = np.asarray(pieces["row"])
    starts = rows[np.flatnonzero(reached[:n])]
    inside = owner >= 0
    spread = np.bincount(owner[inside], minlength=len(starts))
    return pa.table({"row": rows[inside], "record": starts[owner[inside]], "pieces": spread[owner[inside]]})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder.

    One row per record with ``record_type``, ``page_id``, ``url``,
    ``refers_to``, ``payload_bytes`` and ``payload_digest`` (SHA-256). Texts are
    read in splits; only offsets, a few bytes per record, meet by file. Damaged
    files are read up to the first record whose successor is missing.
    """
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"))
    parsed = stored(pieces.select("file", "block", "row", F.octet_length("value").alias("piece_bytes"),
                                  F.md5(F.col("value").cast("binary")).alias("mark"), *_parsed(F.col("value"))), "warc")
    chain = stored(parsed.select("file", "block", "row", "piece_bytes", "record_bytes").groupBy("file")
                   .applyInArrow(_reached, "row long, record long, pieces long"), "warc")
    columns = ["record_type", "page_id", "url", "refers_to", "payload_bytes", "payload_digest"]
    records = parsed.join(chain.where("row = record and pieces = 1").select("row"), "row").select(*columns)
    broken = chain.where("pieces > 1")
    if broken.isEmpty():
        return records
    # Pages that hold a magic themselves are put together from their pieces,
    # whose texts are found again by their digests.
    marks = stored(broken.join(parsed.select("row", "mark"), "row").select("record", "row", "mark"), "warc")
    texts = (pieces.withColumn("mark", F.md5(F.col("value").cast("binary")))
             .join(marks.select("mark").distinct(), "mark", "left_semi").groupBy("mark").agg(F.first("value").alias("value")))
    whole = (marks.join(texts, "mark").groupBy("record")
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row", "value"))), lambda p: p["value"]),
                               MAGIC).alias("value")))
    return records.unionByName(whole.select(*_parsed(F.col("value"))).select(*columns))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages, reads the archives back and returns what each page became."""
    path = fresh_work_dir(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
