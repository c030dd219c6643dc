"""Web archives: pages written as WARC records, and captures assembled from the records of an archive."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seaclim.llm.tables import read, stored
from seaclim.session import run_dir

#: Ends a record's header, and follows its content.
GAP = "\r\n\r\n"
#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT = 1000
RECORD = ("record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
          "payload_digest string, http_header string, payload binary, complete boolean")


def _record(kind: Column | str, record_id: Column, headers: dict[str, Column | str], content: Column) -> Column:
    """One record as text: header lines, a blank line and the content. Headers with a NULL value are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, **headers, "Content-Length": F.octet_length(content)}
    lines = [F.concat(F.lit(f"{k}: "), F.lit(v) if isinstance(v, str) else v.cast("string")) for k, v in named.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(GAP), content)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> None:
    """Write a request, a response and a metadata record for each page, as gzipped WARC files in folder ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, the one with the largest id holds
    the payload and the others are revisit records that refer to it. A NULL page is empty, a NULL url is
    ``about:blank``. Page ids must be unique and not NULL.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.coalesce(html_col, F.lit("")).alias("html"),
                         F.regexp_replace(F.coalesce(url_col, F.lit("about:blank")), r"\s", "%20").alias("url"))
    digests = pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size"))
    # Only payloads that occur again are joined by digest, with ids alone.
    original = (digests.filter(F.col("size") >= LEAST_REVISIT).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    again = (digests.filter(F.col("size") >= LEAST_REVISIT).join(original, "digest").filter("page_id <> original")
             .select("page_id", "original"))

    def name(page: str, record: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.col(page).cast("string"), F.lit(f":{record}>"))

    is_copy = F.col("original").isNotNull()
    shared = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(GAP), F.when(is_copy, "").otherwise(F.col("html")))
    capture = name("page_id", "response")
    host = F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)
    records = F.array(
        _record("request", name("page_id", "request"), shared | {
            "WARC-Concurrent-To": capture, "Content-Type": "application/http; msgtype=request"},
            F.concat(F.lit("GET "), "url", F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(GAP))),
        _record(F.when(is_copy, "revisit").otherwise("response"), capture, shared | {
            "WARC-Refers-To": name("original", "response"),
            "WARC-Profile": F.when(is_copy, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("html")),
            "Content-Type": "application/http; msgtype=response"}, http),
        _record("metadata", name("page_id", "metadata"), shared | {
            "WARC-Concurrent-To": capture, "Content-Type": "application/warc-fields"},
            F.concat(F.lit("page: "), F.col("page_id").cast("string"), F.lit("\r\n"))))
    (pages.join(again, "page_id", "left").select(F.explode(records).alias("value"))
     .write.option("lineSep", GAP).option("compression", "gzip").text(path))


def parse_records(chunks: Iterator[bytes]) -> Iterator[tuple]:
    """Records of an archive cut at every ``GAP``, by the lengths that they declare.

    What does not begin like a record is skipped up to the next that does. A record that the archive
    ends within is given as far as it goes, marked as not complete.
    """
    gap = GAP.encode()
    header, held, size, need = None, [], 0, 0

    def record(content: bytes, complete: bool) -> tuple:
        http, _, payload = content.partition(gap) if "application/http" in header.get("content-type", "") else (
            b"", b"", content)
        return (header.get("warc-type"), header.get("warc-record-id"), header.get("warc-concurrent-to"),
                header.get("warc-refers-to"), header.get("warc-target-uri"), header.get("warc-payload-digest"),
                http.decode("utf-8", "replace"), payload, complete)

    for chunk in chunks:
        if header is not None:
            held += [chunk, gap]
            size += len(chunk) + len(gap)
            if size < need + len(gap):
                continue
            content = b"".join(held)
            yield record(content[:need], True)
            header, chunk = None, content[need + len(gap):].removesuffix(gap)
        if chunk.startswith(b"WARC/"):
            lines = chunk.decode("utf-8", "replace").split("\r\n")[1:]
            header = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
            held, size, need = [], 0, int(header.get("content-length") or 0)
    if header is not None:
        yield record(b"".join(held)[:need], False)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped WARC files in ``path``, one row each.

    A file is read as a stream of chunks between blank lines, so a task holds one record at a time.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, rows, size = [x.split()[0] for x in RECORD.split(", ")], [], 0
        for row in parse_records(bytes(x) for batch in batches for x in batch["value"]):
            rows.append(row)
            size += len(row[7])
            if size > 4 << 20 or len(rows) >= 10_000:
                yield pd.DataFrame(rows, columns=names)
                rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=names)

    return (spark.read.option("lineSep", GAP).text(path).select(F.col("value").cast("binary").alias("value"))
            .mapInPandas(records, RECORD))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: its response or revisit record with the request and metadata records joined to it.

    Returns ``capture_id, record_type, refers_to, target_uri, payload, payload_bytes, payload_digest,
    request, metadata``. Requests and metadata name their capture as concurrent, or it names them; of several
    the one with the smallest id is taken, without one the field is NULL. A record that is repeated in the
    archive gives a row each time. Size and digest are those of the full payload:
    measured for responses, as recorded for revisits. Records without an id are left out.
    """
    is_capture = F.col("record_type").isin("response", "revisit")
    # Links that captures state, turned round.
    named = (records.filter(is_capture & F.col("concurrent_to").isNotNull())
             .select(F.col("record_id").alias("capture"), F.col("concurrent_to").alias("record_id")))

    def joined_record(kind: str) -> DataFrame:
        content = F.when(F.lit(kind == "metadata"), F.col("payload").cast("string"))
        own = records.filter(F.col("record_type") == kind).select("record_id", "concurrent_to", "http_header", content.alias("fields"))
        links = F.array_compact(F.array_distinct(F.array("concurrent_to", "capture")))
        return (own.join(named, "record_id", "left").select(F.explode(links).alias("link"), "record_id", "http_header", "fields")
                .groupBy(F.col("link").alias("record_id"))
                .agg(F.min(F.struct(F.col("record_id").alias("id"), "http_header", "fields")).alias(kind)))

    revisit = F.col("record_type") == "revisit"
    declared = F.nullif(F.regexp_extract("http_header", r"(?i)content-length:\s*(\d+)", 1), F.lit(""))
    # Size and digest are taken before the joins, which then need not move payloads that nobody asks for.
    captures = (records.filter(is_capture & F.col("record_id").isNotNull())
                .select("record_id", "record_type", "refers_to", "target_uri", "payload",
                        F.when(revisit, declared.cast("long"))
                        .otherwise(F.octet_length("payload")).alias("payload_bytes"),
                        F.when(revisit, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(F.sha1("payload"))
                        .alias("payload_digest")))
    return (captures.join(joined_record("request"), "record_id", "left")
            .join(joined_record("metadata"), "record_id", "left").withColumnRenamed("record_id", "capture_id"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, read them back and describe each capture with its request and metadata."""
    path = run_dir(spark, "archives")
    write_archives(read(spark, root, "pages"), path)
    captures = assemble_captures(stored(read_archives(spark, path), "archive_records"))

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:capture:(-?\d+):", 1).cast("long")

    return captures.select(page("capture_id").alias("page_id"), F.col("payload_bytes").cast("long"), "payload_digest",
                           "record_type", page("refers_to").alias("refers_to"), F.col("target_uri").alias("url"),
                           "request", "metadata")
