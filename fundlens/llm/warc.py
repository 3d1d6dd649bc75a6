"""Old ARC web archives converted to WARC, and WARC archives read back.

An ARC file names its own version and fields; each record is one header line
with a declared length, then that many bytes.  The converter supplies what
WARC asks for besides: record ids, ISO timestamps, record types and digests.
Of records with equal payloads one is stored as ``response``; the others are
``revisit`` records that refer to it.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GZIP = b"\x1f\x8b"
ARC_FIELDS = "record_id string, uri string, ip string, date string, mime string, block binary, payload_bytes long, payload_digest string"
WARC_FIELDS = (
    "record_id string, record_type string, uri string, date string, payload_bytes long, payload_digest string, "
    "refers_to string, refers_to_uri string, intact boolean, payload binary"
)


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC writes digests."""
    return b32encode(sha1(payload).digest()).decode()


def http_payload(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers, with the blank line, and what follows them; all is payload where there are none."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def arc_records(name: str, content: bytes) -> Iterator[tuple]:
    """Records of one ARC file, as in ``ARC_FIELDS``.

    The file's first record declares the order of the header fields, which
    differs between versions 1 and 2.  A record cut short at the end of the
    file keeps the bytes that are there.
    """
    content = gzip.decompress(content) if content.startswith(GZIP) else content
    at, names = 0, ["url", "ip-address", "archive-date", "content-type", "archive-length"]
    while at < len(content):
        if content[at : at + 1] == b"\n":  # records are set apart by line ends
            at += 1
            continue
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        values = content[at:end].decode("utf-8", "replace").rstrip("\r").split(" ")
        if not values[-1].isdigit():
            raise ValueError(f"{name}: no record header at byte {at}")
        block = content[end + 1 : end + 1 + int(values[-1])]
        if values[0].startswith("filedesc:"):
            names = block.decode("ascii", "replace").split("\n")[1].strip().lower().split(" ")
        else:
            field = dict(zip(names, values))
            when = re.fullmatch(r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", field.get("archive-date", "")) or ["", "1970", "01", "01", "00", "00", "00"]
            date = "{}-{}-{}T{}:{}:{}Z".format(*[when[i] for i in range(1, 7)])
            record_id = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}@{at}')}"
            payload = http_payload(block)[1]
            yield record_id, field["url"], field.get("ip-address"), date, field.get("content-type"), block, len(payload), digest(payload)
        at = end + 1 + int(values[-1])


def warc_records(content: bytes) -> Iterator[tuple]:
    """Records of one WARC file, as in ``WARC_FIELDS``, read by their declared lengths.

    A response is ``intact`` if its payload has the digest that its header
    names.  A revisit has the HTTP headers of the original only; its payload's
    length stands there.
    """
    stream = gzip.open(io.BytesIO(content)) if content.startswith(GZIP) else io.BytesIO(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no WARC record where one should begin")
        field = {}
        while header := stream.readline().strip():
            key, _, value = header.decode().partition(":")
            field[key.lower()] = value.strip()
        head, payload = http_payload(stream.read(int(field["content-length"])))
        named, kind = field.get("warc-payload-digest", "").removeprefix("sha1:"), field["warc-type"]
        size, found = len(payload), digest(payload)
        if kind == "revisit":
            length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", head)
            size, found, payload = int(length[1]) if length else None, named, None
        yield (
            field["warc-record-id"].strip("<>"), kind, field.get("warc-target-uri"), field.get("warc-date"), size, found,
            (field.get("warc-refers-to") or "").strip("<>") or None, field.get("warc-refers-to-target-uri"), found == named, payload,
        )


def _parsed(archives: DataFrame, fields: str, parse) -> DataFrame:
    """One row per record of every archive, sent on in batches of about 8 MB."""
    schema = archives.sparkSession.createDataFrame([], fields).schema
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    arrow = pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in schema])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), arrow.types)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for part in batches:
            for path, content in zip(part["path"], part["content"]):
                for row in parse(path.as_py(), content.as_py()):
                    rows.append(row)
                    size += 500 + sum(len(v) for v in row if isinstance(v, bytes))
                    if size > 8 << 20:
                        yield batch(rows)
                        rows, size = [], 0
        if rows:
            yield batch(rows)

    return archives.select("path", "content").mapInArrow(run, schema)


def read_arc(archives: DataFrame) -> DataFrame:
    """Records of ARC files given as (path, content), as ``spark.read.format("binaryFile")`` lists them."""
    return _parsed(archives, ARC_FIELDS, arc_records)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all WARC files in a folder."""
    return _parsed(spark.read.format("binaryFile").load(folder), WARC_FIELDS, lambda _, content: warc_records(content))


def with_originals(records: DataFrame, rank: Column) -> DataFrame:
    """Adds ``refers_to`` and ``refers_to_uri``: of equal payloads, the record with the highest ``rank``.

    Both are null for that record itself.  Only ids and digests are grouped,
    and joined back by record, so a payload that very many records share is no
    burden to any one task.
    """
    narrow = records.select("record_id", "uri", "payload_digest", rank.alias("rank"))
    best = narrow.groupBy("payload_digest").agg(F.max(F.struct("rank", "record_id", "uri")).alias("best"), F.count(F.lit(1)).alias("n"))
    copies = narrow.join(best.where("n > 1"), "payload_digest").where("record_id != best.record_id")
    return records.join(copies.select("record_id", F.col("best.record_id").alias("refers_to"), F.col("best.uri").alias("refers_to_uri")), "record_id", "left")


def write_warc(records: DataFrame, folder: str, records_per_file: int = 5000) -> None:
    """Gzipped WARC files in a new folder, written by Spark so that every machine's part arrives whole."""
    line = lambda name, value: F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    copy = F.col("refers_to").isNotNull()
    block = F.col("block").cast("string")
    # What a revisit keeps: the HTTP headers, up to the payload.
    block = F.when(copy, F.expr("substring(block, 1, octet_length(block) - CAST(payload_bytes AS INT))").cast("string")).otherwise(block)
    http = F.expr("substring(block, 1, 5) = CAST('HTTP/' AS BINARY)")
    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(copy, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("uri")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        line("WARC-Refers-To-Target-URI", F.col("refers_to_uri")),
        line("WARC-Profile", F.when(copy, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length("_block").cast("string")),
    )
    lines = records.withColumn("_block", block).select(F.concat(head, F.lit("\r\n"), "_block").alias("value"))
    # Spark ends each value with the separator, which is how WARC ends a record.
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(folder)


def convert(archives: DataFrame, folder: str, rank: Column | None = None) -> DataFrame:
    """ARC files turned into WARC files in ``folder``; returns the records read back from those.

    ``archives`` has (path, content).  Among equal payloads the record with the
    highest ``rank`` (by default the latest date) is the response.  Empty
    payloads are equal too; no archives give no records.
    """
    records = read_arc(archives)
    write_warc(with_originals(records, F.col("date") if rank is None else rank), folder)
    return read_warc(archives.sparkSession, folder)
