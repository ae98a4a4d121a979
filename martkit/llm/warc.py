"""Writing web archives (WARC 1.1) and reading them (1.0 and 1.1) with splittable reads.

A reader may start in the middle of an archive, where the record mark can also be part of a
page.  So every mark is only a candidate.  Each candidate names the place where its record would
end and the next begin, and pointer jumping from the start of the file keeps just the records
that an unbroken chain reaches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.storage import materialize
from martkit.session import work_dir

MARK, VERSION = "WARC/1.", "1\r\n"
GAP = "\r\n\r\n"


def base32_sha1(data: str) -> Column:
    """Upper-case base32 of the SHA-1 of a column, as archives write digests."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_revisit: int = 0) -> None:
    """Writes one record per row of ``pages`` (page_id, url, html) to archive files under ``path``.

    Of pages with equal content the one with the largest id is a full response; the others are
    revisit records that refer to it and carry no content.  Pages under ``least_revisit`` bytes
    are always responses, and so are pages without an id.  Rows that repeat an id are records of
    their own.  NULL content counts as empty, and a NULL url is left out.  ``date`` is the time
    of the crawl.  Files hold whole records and no more than 20,000 of them.
    """
    content = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", content.alias("html")).withColumn("digest", base32_sha1("html"))
    digests = rows.select("page_id", "digest", F.octet_length("html").alias("size"))
    copies = digests.where(F.col("size") >= least_revisit).groupBy("digest")
    copies = copies.agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(materialize(copies.drop("n"), "repeated-pages"), "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("response"), F.lit(False))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def record_id(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(">"))

    size = F.octet_length("html").cast("string")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), header("Content-Length", size), F.lit("\r\n")
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit(MARK + VERSION),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id("page_id")),
        header("WARC-Target-URI", F.regexp_replace("url", r"\s+", "%20")),
        header("WARC-Date", F.lit(date)),
        header("WARC-Refers-To", F.when(revisit, record_id("response"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
        F.lit("\r\n\r"),  # the line end adds the last line feed
    )
    rows.select(record.alias("value")).write.option("lineSep", "\n").option("maxRecordsPerFile", 20_000).text(path)


def _reachable(file: pd.DataFrame) -> pd.DataFrame:
    """The candidates of one file that a chain from its start reaches, by pointer jumping."""
    file = file.sort_values("at", ignore_index=True)
    at, successor = file["at"].to_numpy(), file["successor"].to_numpy()
    jump = np.searchsorted(at, successor)
    jump = np.where((successor >= 0) & (at[np.minimum(jump, len(at) - 1)] == successor), jump, len(at))
    jump = np.append(jump, len(at))
    reached = np.zeros(len(at) + 1, dtype=bool)
    reached[0] = True
    for _ in range(max(1, len(at)).bit_length()):
        reached[jump[reached]] = True
        jump = jump[jump]
    return file[reached[:-1]]


def _block_size(head: Column) -> Column:
    """The length that a record's head states, NULL where it is no head."""
    return F.regexp_extract(head, r"^[01]\r\n(?:[^\r]*\r\n)*?(?i:Content-Length): *(\d+)", 1).try_cast("long")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Reads the records of all archive files under ``path``, split over tasks at any place.

    Returns page_id (text), url, record_type, refers_to (text), payload_digest as written,
    payload_bytes (of the full content) and ``payload`` (NULL for revisits).  Marks inside a
    page start no record; such pages come back whole.  A damaged file is read up to the damage.
    Records of pages without an id have a NULL page_id.
    """
    pieces = spark.read.option("lineSep", MARK).text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    length = F.octet_length("value").cast("long")
    head = F.substring_index("value", GAP, 1)
    size = _block_size(head)
    facts = pieces.select("file", "split", "row", length.alias("length"), (F.octet_length(head) + size + 8).alias("needs"))
    facts = materialize(facts, "record-candidates")

    # Where each piece begins: the pieces of earlier splits, then those before it in its own.
    step = F.col("length") + len(MARK)
    totals = facts.groupBy("file", "split").agg(F.sum(step).alias("total"))
    splits = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    rows = Window.partitionBy("file", "split").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file", "split", F.coalesce(F.sum("total").over(splits), F.lit(0)).alias("offset"))
    at = F.col("offset") + F.coalesce(F.sum(step).over(rows), F.lit(0))
    placed = facts.join(offsets, ["file", "split"]).withColumn("at", at)
    candidates = placed.where("at > 0").select(
        "file", "split", "row", "length", "needs", "at", F.coalesce(F.col("at") + F.col("needs") + len(MARK), F.lit(-1)).alias("successor")
    )
    records = candidates.groupBy("file").applyInPandas(_reachable, candidates.schema)
    records = materialize(records.where("needs is not null"), "records")

    # Nearly every piece is one whole record, so the few others are taken out and contents stay in place.
    place = ["file", "split", "row"]
    others = materialize(facts.join(records.where("length >= needs"), place, "left_anti").select(place), "other-pieces")
    whole = pieces.join(others, place, "left_anti")
    cut = records.where("length < needs").select("file", F.col("at").alias("start"), "successor")
    inside = placed.join(cut, "file").where("at >= start and at < successor").select("file", "split", "row", "start", "at")
    inside = materialize(inside, "parts-of-cut-records")
    parts = pieces.join(inside, place).groupBy("file", "start")
    joined = F.sort_array(F.collect_list(F.struct("at", "value")))["value"]
    mended = parts.agg(F.array_join(joined, MARK).alias("value")).select("value")
    return _parsed(whole.select("value").union(mended))


def _parsed(records: DataFrame) -> DataFrame:
    head, rest = F.substring_index("value", GAP, 1), F.col("value").cast("binary")

    def field(name: str, value: str = r"[^\r]*") -> Column:
        return F.nullif(F.regexp_extract("head", rf"(?:^|\r\n){name}: ({value})", 1), F.lit(""))

    found = records.select(head.alias("head"), rest.alias("bytes"))
    block = F.substring("bytes", F.octet_length("head") + 5, _block_size(F.col("head")).cast("int"))
    found = found.withColumn("block", block)
    http = F.substring_index(F.col("block").cast("string"), GAP, 1)
    found = found.withColumn("http", http).withColumn("type", field("WARC-Type"))
    page = r"(?:<urn:page:)?([^>\r]*)"
    return found.select(
        F.nullif(F.regexp_extract("head", rf"WARC-Record-ID: {page}", 1), F.lit("")).alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        F.col("type").alias("record_type"),
        F.nullif(F.regexp_extract("head", rf"WARC-Refers-To: {page}", 1), F.lit("")).alias("refers_to"),
        F.regexp_extract("head", r"WARC-Payload-Digest: sha1:(\w+)", 1).alias("payload_digest"),
        F.regexp_extract("http", r"(?i:Content-Length): *(\d+)", 1).try_cast("long").alias("payload_bytes"),
        F.when(F.col("type") != "revisit", F.expr("substring(block, octet_length(http) + 5)")).alias("payload"),
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and lists the records read back; the digests and sizes are those of the content read."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    path = work_dir(spark, "archive")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    response = F.col("payload").isNotNull()
    return read_archives(spark, path).select(
        F.col("page_id").cast(kind).alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, base32_sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
