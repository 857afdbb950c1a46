"""Web captures as WARC archives: writing them, and assembling them again."""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialyflow.llm import tables
from dialyflow.session import run_folder

LINE = "\r\n"
VERSION = "WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string, "
          "payload_digest string, payload binary")
BATCH = pa.schema({"record_id": pa.string(), "record_type": pa.string(), "concurrent_to": pa.list_(pa.string()),
                   "refers_to": pa.string(), "target_uri": pa.string(), "payload_digest": pa.string(),
                   "payload": pa.binary()})
BYTES_AT_ONCE = 4 << 20


def _record_id(kind: str, page_id: Column) -> Column:
    """A stable identifier in the form of a UUID."""
    digits = F.md5(F.concat(F.lit(f"{kind} "), page_id.cast("string")))
    return F.regexp_replace(digits, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", r"<urn:uuid:$1-$2-$3-$4-$5>")


def _record(kind: str | Column, record_id: Column, content_type: str, block: Column, date: str,
            **fields: Column) -> Column:
    """One record as text, without its last line end. NULL fields are left out."""
    named = {"WARC-Type": F.lit(kind) if isinstance(kind, str) else kind, "WARC-Record-ID": record_id,
             "WARC-Date": F.lit(date)}
    named |= {f"WARC-{name.replace('_', '-').title()}".replace("-Uri", "-URI"): value for name, value in fields.items()}
    named |= {"Content-Type": F.lit(content_type), "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in named.items()]
    return F.concat(F.concat_ws(LINE, F.lit(VERSION), *lines), F.lit(LINE * 2), block, F.lit(LINE))


def write_archives(pages: DataFrame, path: str, date: str, min_bytes: int = 1000,
                   records_per_file: int = 6000) -> None:
    """Writes a request, a response or revisit, and a metadata record per row of ``pages``.

    ``pages`` has page_id, url and html; the payload is the html in UTF-8, NULL being
    empty. Of equal payloads of at least ``min_bytes`` bytes the row with the largest
    page_id is the response, and the others are revisits that refer to it without
    repeating the payload. The request and the metadata, which holds the page_id,
    name the response in WARC-Concurrent-To. Files are compressed and hold
    ``records_per_file`` records at most.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("content"))
    sources = (rows.where(F.octet_length("payload") >= min_bytes).groupBy("content")
               .agg(F.max("page_id").alias("source"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    rows = rows.join(sources, "content", "left")
    again = F.col("source") != F.col("page_id")
    head = F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE * 2}")
    capture = _record_id("capture", F.col("page_id"))
    request = _record("request", _record_id("request", F.col("page_id")), "application/http;msgtype=request",
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{LINE * 2}")), date,
                      concurrent_to=capture, target_uri=F.col("url"))
    response = _record(F.when(again, "revisit").otherwise("response"), capture, "application/http;msgtype=response",
                       F.concat(head, F.when(again, "").otherwise(F.col("payload"))), date, target_uri=F.col("url"),
                       payload_digest=F.concat(F.lit("sha1:"), F.sha1("payload")),
                       refers_to=F.when(again, _record_id("capture", F.col("source"))),
                       profile=F.when(again, SAME_PAYLOAD))
    metadata = _record("metadata", _record_id("metadata", F.col("page_id")), "application/warc-fields",
                       F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(LINE)), date,
                       concurrent_to=capture, target_uri=F.col("url"))
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", LINE).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def _records(content: pa.Buffer) -> Iterator[dict[str, str | bytes]]:
    """The records of one compressed archive, by the lengths they state."""
    with gzip.GzipFile(fileobj=pa.BufferReader(content)) as file:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"a record should begin here: {line[:80]!r}")
            fields, concurrent = {}, []
            while (line := file.readline()).strip():
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
                if name.lower() == "warc-concurrent-to":
                    concurrent.append(value.strip())
            block = file.read(int(fields["content-length"]))
            if fields.get("content-type", "").startswith("application/http"):
                block = block.partition(b"\r\n\r\n")[2]
            yield {"record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
                   "concurrent_to": concurrent, "refers_to": fields.get("warc-refers-to"),
                   "target_uri": fields.get("warc-target-uri"), "payload_digest": fields.get("warc-payload-digest"),
                   "payload": block}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the compressed archives under ``path``; see ``RECORD`` for the columns.

    The payload is what follows the HTTP head, or the whole block of other records.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for record in _records(content.as_buffer()):
                    rows.append(record)
                    size += 1000 + len(record["payload"])
                    if size > BYTES_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(rows, BATCH)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, BATCH)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


#: The columns of a capture, with the types of records that they hold.
PARTS = {"capture": ("response", "revisit", "resource"), "requests": ("request",), "metadata": ("metadata",)}


def _capture_ids(records: DataFrame) -> DataFrame:
    """record_id, capture_id: the record that each one belongs to, at most two links away.

    That is a capture where there is one, else a request, and of several the one with the smallest id.
    """
    rank = F.when(F.col("record_type").isin(*PARTS["capture"]), 0).when(F.col("record_type") == "request", 1).otherwise(2)
    heads = records.select("record_id", F.struct(rank.alias("rank"), "record_id").alias("head")).distinct()
    named = records.select("record_id", F.explode("concurrent_to").alias("other"))
    links = named.union(named.select("other", "record_id")).distinct()
    for _ in range(2):
        near = links.join(heads.withColumnRenamed("record_id", "other"), "other").select("record_id", "head")
        heads = heads.union(near).groupBy("record_id").agg(F.min("head").alias("head"))
    return heads.select("record_id", F.col("head.record_id").alias("capture_id"))


def captures(records: DataFrame, with_payload: tuple[str, ...] = tuple(PARTS)) -> DataFrame:
    """One nested row per capture: capture_id, capture, requests, metadata.

    A capture is a response, revisit or resource record. Requests and metadata records
    belong to it through WARC-Concurrent-To, whichever of them names the other, also by way
    of one record between them. Those without a capture form a row in which it is NULL.
    Records of other types are left out, and of a record stored twice one copy counts. An
    empty table gives no rows.

    Payloads of parts outside ``with_payload`` are NULL and aren't moved; their length and
    SHA-1 stay. ``records`` is read twice, so that payloads of captures move only once.
    """
    captured = F.col("record_type").isin(*PARTS["capture"])
    moved = F.col("record_type").isin(*(kind for part in with_payload for kind in PARTS[part]))
    record = F.struct("record_id", "record_type", "refers_to", "target_uri", "payload_digest",
                      F.when(moved, F.col("payload")).alias("payload"),
                      F.octet_length("payload").cast("long").alias("payload_bytes"),
                      F.sha1("payload").alias("payload_sha1")).alias("record")
    known = records.where(F.col("record_type").isin(*(kind for kinds in PARTS.values() for kind in kinds)))
    light = tables.written(known.withColumn("payload", F.when(~captured, F.col("payload"))), "light_records")
    others = (light.where(~captured).select("record_id", record).groupBy("record_id").agg(F.max("record").alias("record"))
              .join(_capture_ids(light), "record_id").select("capture_id", "record"))
    kind = F.col("record.record_type")
    return (known.where(captured).select(F.col("record_id").alias("capture_id"), record).union(others)
            .groupBy("capture_id").agg(
                F.max(F.when(kind.isin(*PARTS["capture"]), F.col("record"))).alias("capture"),
                *(F.sort_array(F.collect_list(F.when(kind.isin(*PARTS[part]), F.col("record")))).alias(part)
                  for part in ("requests", "metadata"))))


def archive_job(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as archives and read back: page_id, payload_bytes, payload_digest,
    record_type and, for revisits, the page_id they refer to."""
    path = f"{run_folder(spark, 'archives')}/warc"
    write_archives(tables.read(spark, root, "pages"), path, date="2024-01-01T00:00:00Z")
    rows = captures(read_archives(spark, path), with_payload=("metadata",)).select(
        "capture_id", F.regexp_extract(F.get("metadata", F.lit(0))["payload"].cast("string"), r"page-id: (\S+)", 1)
        .cast("long").alias("page_id"),
        F.col("capture.record_type").alias("record_type"), F.col("capture.refers_to").alias("source"),
        F.col("capture.payload_bytes").alias("own_bytes"), F.col("capture.payload_sha1").alias("own_digest"))
    rows = tables.written(rows, "captures")
    responses = rows.where("record_type = 'response'").select(
        F.col("capture_id").alias("source"), F.col("page_id").alias("refers_to"),
        F.col("own_bytes").alias("bytes"), F.col("own_digest").alias("digest"))
    return (rows.join(responses, "source", "left")
            .select("page_id", F.coalesce("bytes", "own_bytes").alias("payload_bytes"),
                    F.coalesce("digest", "own_digest").alias("payload_digest"), "record_type", "refers_to"))
