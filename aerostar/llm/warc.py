"""Web archives (WARC 1.1) written and read in chunks.

A payload is written as segments: a first record, and continuation records for
what goes beyond a segment, as the standard foresees. Each segment is one row,
so no task ever holds a whole oversized payload. Archives are read back line
by line into a table of chunks, one row per record and chunk number, with the
payload's digest and size up to that chunk.

Spark's own text writer and reader do the file work, so archives can lie in
any store that Spark reaches. Each partition of records becomes one archive,
compressed whole and read by one task from its start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostar.config import scratch_folder
from aerostar.operators.joins import lookup_join

SEGMENT_BYTES = 1 << 20
# Smaller payloads are always written out, even if an equal one stands elsewhere.
REVISIT_BYTES = 1000
# Up to this many repeated payloads, their digests are sent to every executor.
SENT_DIGESTS = 200_000
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, chunk_no int, record_type string, refers_to string, target_uri string, "
          "payload binary, payload_bytes long, payload_digest string, is_last boolean")


def _lines(*lines: Column | str) -> Column:
    """Header lines, each ended as the standard wants, and the empty line after them; null lines are left out."""
    ended = [F.concat(F.lit(x) if isinstance(x, str) else x, F.lit("\r\n")) for x in lines]
    return F.concat(*[F.coalesce(x, F.lit("")) for x in ended], F.lit("\r\n"))


def archive_records(records: DataFrame, segment_bytes: int = SEGMENT_BYTES, moment: datetime | None = None) -> DataFrame:
    """The text of every record segment, for a table of (record_id, target_uri, payload).

    Of records with equal payloads of at least ``REVISIT_BYTES``, the one with
    the largest id is written as a response and the others as revisits that
    refer to it. A null payload counts as an empty one, a null id as an empty name.
    """
    source = records.select("record_id", "target_uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    name = F.coalesce(F.col("record_id").cast("string"), F.lit(""))
    source = source.withColumns({"name": name, "digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    # Only the ids and digests of large payloads are grouped, and only repeated ones are kept.
    repeated = (
        source.filter(F.col("size") >= REVISIT_BYTES)
        .groupBy("digest", "size")
        .agg(F.max("record_id").alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    # Mostly they are few; then the payloads themselves stay where they are.
    source = lookup_join(source, repeated, ["digest", "size"], "left", SENT_DIGESTS)
    revisit = F.col("original") != F.col("record_id")
    refers_to = F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:record:"), F.col("original"), F.lit(">")))
    # The block of a response is an HTTP response, whose header also says how long the payload is.
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), "size"))
    pieces = F.when(F.coalesce(revisit, F.lit(False)), F.array(F.lit(b""))).otherwise(F.expr(
        f"transform(sequence(0L, greatest(size - 1, 0L) div {segment_bytes}), "
        f"i -> substring(payload, int(i * {segment_bytes}) + 1, {segment_bytes}))"))
    segments = source.select(
        "name", "target_uri", "digest", "size", revisit.alias("revisit"), refers_to.alias("refers_to"),
        F.size(pieces).alias("n"), F.posexplode(pieces).alias("i", "piece"))
    first = F.col("i") == 0
    block = F.when(first, F.concat(http.cast("binary"), F.col("piece"))).otherwise(F.col("piece"))
    stamp = (moment or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(F.lit("<urn:record:"), "name", F.lit(">"))
    single = F.col("n") == 1
    header = _lines(
        "WARC/1.1",
        F.concat(F.lit("WARC-Type: "), F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.when(first, record).otherwise(
            F.concat(F.lit("<urn:record:"), "name", F.lit(":"), F.col("i") + 1, F.lit(">")))),
        f"WARC-Date: {stamp}",
        # An address cannot hold line ends; they would end the header line.
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("target_uri", "[\r\n]", "%0A")),
        F.when(first, F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest")),
        F.when(first, F.col("refers_to")),
        F.when(F.col("revisit"), f"WARC-Profile: {_SAME_PAYLOAD}"),
        F.when(~single, F.concat(F.lit("WARC-Segment-Number: "), F.col("i") + 1)),
        F.when(~first, F.concat(F.lit("WARC-Segment-Origin-ID: "), record)),
        F.when(~single & (F.col("i") == F.col("n") - 1), F.concat(F.lit("WARC-Segment-Total-Length: "), F.octet_length(http) + F.col("size"))),
        F.when(first, "Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    return segments.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))


def write_archives(records: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write (record_id, target_uri, payload) as compressed archives into a new folder."""
    writer = archive_records(records, segment_bytes).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.text(folder)


class ArchiveReader:
    """Takes an archive's bytes as they come and gives its chunks."""

    def __init__(self) -> None:
        self.waiting, self.header, self.left = b"", None, 0
        self.record: dict | None = None

    def feed(self, data: bytes) -> Iterator[tuple]:
        self.waiting += data
        while True:
            if self.header is None:
                start = self.waiting.find(b"WARC/")
                end = self.waiting.find(b"\r\n\r\n", start)
                if start < 0 or end < 0:
                    return
                lines = self.waiting[start:end].decode("utf-8", "surrogateescape").split("\r\n")[1:]
                self.header = dict(line.split(": ", 1) for line in lines)
                self.left = int(self.header["Content-Length"])
                self.waiting = self.waiting[end + 4 :]
            if len(self.waiting) < self.left:
                return
            block, self.waiting = self.waiting[: self.left], self.waiting[self.left :]
            header, self.header = self.header, None
            yield self._chunk(header, block)

    def _chunk(self, header: dict, block: bytes) -> tuple:
        kind = header["WARC-Type"]
        if kind != "continuation":
            http, _, block = block.partition(b"\r\n\r\n")
            self.record = {
                "id": header["WARC-Record-ID"][12:-1], "kind": kind, "chunk": 0, "bytes": 0, "digest": hashlib.sha1(),
                "refers": header["WARC-Refers-To"][12:-1] if kind == "revisit" else None,
                "uri": header.get("WARC-Target-URI"),
                "size": int(http.lower().partition(b"content-length: ")[2].split(b"\r\n")[0]),
            }
        else:
            self.record["chunk"] += 1
        record = self.record
        record["digest"].update(block)
        record["bytes"] += len(block)
        digest, size = record["digest"].hexdigest(), record["bytes"]
        if kind == "revisit":
            # Its payload is that of the record it refers to; the header holds digest and size.
            digest, size = header["WARC-Payload-Digest"].partition(":")[2], record["size"]
        return (record["id"], record["chunk"], record["kind"], record["refers"], record["uri"], block, size, digest,
                size == record["size"])


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The chunks of all archives in a folder, one row per record and chunk number.

    ``payload_digest`` (SHA-1) and ``payload_bytes`` cover the payload up to
    and with each chunk, so those of the chunk where ``is_last`` holds are the
    whole payload's. A revisit has one empty chunk with the digest and size of
    the payload it refers to. Without ``with_payload`` that column is null.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(F.col("value").cast("binary"))
    names = [field.split()[0] for field in CHUNKS.split(", ")]
    kinds = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ArchiveReader()
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for line in batch.column(0):
                for chunk in reader.feed(line.as_py() + b"\n"):
                    held += len(chunk[5]) + 200
                    rows.append(chunk if with_payload else (*chunk[:5], None, *chunk[6:]))
                    if held > SEGMENT_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)

    return lines.mapInArrow(read, CHUNKS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into web archives, read them back and list what each record holds."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = scratch_folder(spark, "web-archives")
    write_archives(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"),
                                F.col("html").cast("binary").alias("payload")), archives)
    chunks = read_archives(spark, archives, with_payload=False).filter("is_last")
    return chunks.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                         F.col("refers_to").cast("long").alias("refers_to"))
