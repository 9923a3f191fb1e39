"""Web archives: writing WARC files, giving every record its own gzip member, and indexing them.

Some archives are one gzip stream from end to end and can only be read from the start. The
normaliser inflates such a file once and compresses every record on its own, so that a
record can be read with its offset and length, which a sidecar table lists.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Shorter payloads are always stored: a reference to another record would take as much room.
REVISIT_BYTES = 100
# An archive is closed once its records reach this size before compression, so it is larger by one record at most.
ARCHIVE_BYTES = 256 << 20
_BATCH_BYTES = 4 << 20
_READ_BYTES = 1 << 16
INDEX_COLUMNS = ("archive string, offset bigint, length bigint, page_id bigint, record_type string, refers_to bigint, "
                 "payload_bytes bigint, payload_digest string, intact boolean")


def page_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """``record``: one WARC record per row of ``pages`` (page_id, url, html), without its closing line breaks.

    Of equal payloads of :data:`REVISIT_BYTES` or more, the one with the smallest
    ``page_id`` is stored as a response and the others refer to it. A null html is an
    empty payload, a null url an empty one; spaces and control characters in a url are encoded.
    A page without an id is stored as a response of its own; pages that share an id share the name.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20").alias("url"),
                          payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha2(payload, 256).alias("digest"))
    copied = (hashed.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows"))
    placed = hashed.join(copied, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))

    def line(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    page = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))
    first = F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))
    return placed.select(F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page), line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", first), line(
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block).alias("record"))


def write_archives(records: DataFrame, path: str) -> None:
    """Writes records as archives that are one gzip stream each; the line separator closes a record.

    Every task fills archives up to :data:`ARCHIVE_BYTES`, in folders named by their number in the task.
    """
    limit = ARCHIVE_BYTES

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = archive = 0
        for batch in batches:
            numbers = []
            for length in pc.binary_length(batch.column(0)).to_pylist():
                if size >= limit:
                    size, archive = 0, archive + 1
                numbers.append(archive)
                size += length
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(numbers, pa.int32())], names=["record", "archive"])

    numbered = records.select("record").mapInArrow(number, "record string, archive int")
    numbered.write.partitionBy("archive").option("compression", "gzip").option("lineSep", "\r\n\r\n").text(path)


def inflated(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Pieces of the inflated content with the member's offset and, at its end, its length (before: 0).

    Zero bytes between members are padding and are skipped.
    """
    at = 0
    while at < len(data):
        if not data[at]:
            at += 1
            continue
        start, stream = at, zlib.decompressobj(31)
        while not stream.eof:
            part = data[at:at + _READ_BYTES]
            if not part:
                raise ValueError("the archive ends inside a gzip member")
            piece = stream.decompress(part)
            at += len(part) - len(stream.unused_data)
            yield start, at - start if stream.eof else 0, piece


def split_records(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """The records of an inflated archive, each from its version line to its closing line breaks."""
    buffer = bytearray()
    need = 0
    for piece in pieces:
        buffer += piece
        while True:
            if not need:
                head = buffer.find(b"\r\n\r\n")
                if head < 0:
                    break
                need = head + 4 + int(header_fields(bytes(buffer[:head]))["content-length"]) + 4
            if len(buffer) < need:
                break
            yield bytes(buffer[:need])
            del buffer[:need]
            need = 0
    if buffer:
        raise ValueError("the archive ends inside a record")


def header_fields(head: bytes) -> dict[str, str]:
    """Names in lower case and values of a record's header lines."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrites the archives in ``source`` with one gzip member per record into the new folder ``target``.

    The last byte of a member is the high byte of its record's size: zero below 16 MB. It
    is left to the writer, which puts a zero byte after every row; after a larger
    record that byte is padding, which gzip readers skip.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                members, size = [], 0
                for record in split_records(piece for _, _, piece in inflated(content.as_py())):
                    member = gzip.compress(record, 6, mtime=0)
                    members.append(member[:-1] if not member[-1] else member)
                    size += len(member)
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])
                        members, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    archives = spark.read.format("binaryFile").load(source).select("content")
    members = archives.mapInArrow(rewrite, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(target)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``, with :data:`INDEX_COLUMNS`.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, for a revisit the
    one it refers to. ``intact`` says that a stored payload has the stated size and digest.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, pieces = [], []
                for offset, length, piece in inflated(content.as_py()):
                    pieces.append(piece)
                    if length:
                        for record in split_records(pieces):
                            rows.append((archive, offset, length, *described(record)))
                        pieces = []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)

    names = [c.split()[0] for c in INDEX_COLUMNS.split(", ")]
    kinds = [{"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}[c.split()[1]] for c in INDEX_COLUMNS.split(", ")]
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(walk, INDEX_COLUMNS)


def described(record: bytes) -> tuple:
    """Page, type, reference, payload size and digest of one record, and whether its payload agrees."""
    head, _, block = record[:-4].partition(b"\r\n\r\n")
    fields = header_fields(head)
    http, _, payload = block.partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    size, digest = int(header_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
    stored_here = fields["warc-type"] == "response"
    intact = len(payload) == size and hashlib.sha256(payload).hexdigest() == digest if stored_here else not payload
    return page("warc-record-id"), fields["warc-type"], page("warc-refers-to"), size, digest, intact


def write_index(spark: SparkSession, path: str) -> DataFrame:
    """Reads the archives in ``path`` back and stores their index beside them, in ``_index``."""
    read_archives(spark, path).write.parquet(f"{path}/_index")
    return spark.read.schema(INDEX_COLUMNS).parquet(f"{path}/_index")
