"""Web archives: writing pages as WARC records, normalising the archives and reading them back.

Pages are first written the way many crawlers leave them, as one gzip stream per archive, which can only
be read from its start. The normaliser inflates each archive once, writes every record again as a gzip
member of its own, and puts an index of offsets beside the archive, so that single records can be read.

All files go through Spark's text writer, which works on any store and commits each task's files only
once. It ends every row with a separator. In the first archives that is the double line break that
ends a WARC record. In the normalised ones it is the zero byte that every gzip member here ends with:
a member's last byte is the top byte of its length, zero below 16 MB, and larger records are followed
by an empty member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.common import attach_per_key, keep
from corvid.session import read_table, run_folder

BLOCK_BYTES = 4 << 20       # of records that are written at a time; a larger record is a block of its own
BLOCKS_PER_ARCHIVE = 64
LEAST_REVISIT_BYTES = 0
CAPTURED = "2026-01-01T00:00:00Z"
END = b"\r\n\r\n"
PIECE = 1 << 16


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32. Five hexadecimal digits are four in base 32."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def warc_records(spark: SparkSession, pages: DataFrame, least: int = LEAST_REVISIT_BYTES,
                 captured: str = CAPTURED) -> DataFrame:
    """One WARC record per row of ``pages`` (page_id, url, html), without its final line breaks, in the
    column ``record``. A null html is an empty payload, a null url becomes the record's own id.

    Of equal payloads of ``least`` bytes and more, the page with the smallest id is a response (with a
    repeated id, each of its rows) and the others are revisits that refer to it and leave the payload out."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20]", "%20").alias("url"), payload.alias("html"),
                        F.octet_length(payload).alias("bytes"), base32_sha1(payload.cast("binary")).alias("digest"))
    first = keep(spark, rows.where(F.col("bytes") >= least).groupBy("digest")
                 .agg(F.min("page_id").alias("page_id"), F.count("*").alias("pages")), "first-pages")
    rows = attach_per_key(rows, first, "digest", "pages", "page_id", "first")
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    revisit = ~F.coalesce(F.col("first.page_id") == F.col("page_id"), F.col("first.page_id").isNull())
    line = lambda *x: F.concat(*[F.lit(v) if isinstance(v, str) else v for v in x], F.lit("\r\n"))
    http = F.concat(line("HTTP/1.1 200 OK"), line("Content-Type: text/html; charset=utf-8"),
                    line("Content-Length: ", F.col("bytes").cast("string")), F.lit("\r\n"))
    body = F.when(revisit, "").otherwise(F.col("html"))
    return rows.select(F.concat(
        line("WARC/1.1"), line("WARC-Type: ", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID: ", name(F.col("page_id"))),
        line("WARC-Target-URI: ", F.coalesce("url", F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")), F.lit("urn:page:"))),
        line(f"WARC-Date: {captured}"), line("WARC-Payload-Digest: sha1:", F.col("digest")),
        F.when(revisit, F.concat(line("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                                 line("WARC-Refers-To: ", name(F.col("first.page_id"))))).otherwise(""),
        line("Content-Type: application/http;msgtype=response"),
        line("Content-Length: ", (F.octet_length(http) + F.octet_length(body)).cast("string")),
        F.lit("\r\n"), http, body).alias("record"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records joined to blocks of up to BLOCK_BYTES, so that archives can be limited by size."""
    held, size = [], 0
    block = lambda: pa.RecordBatch.from_arrays([pa.array([END.decode().join(held)], pa.string())], ["record"])
    for batch in batches:
        for record in batch["record"]:
            more = len(record.as_buffer())
            if held and size + more > BLOCK_BYTES:
                yield block()
                held, size = [], 0
            held.append(record.as_py())
            size += more + len(END)
    if held:
        yield block()


def write_streamed_archives(records: DataFrame, folder: str) -> None:
    """Write ``records`` as archives of one gzip stream each, of BLOCKS_PER_ARCHIVE blocks at most: about 256 MB before
    compression, or more where single records are larger than a block."""
    (records.select("record").mapInArrow(_blocks, "record string").write.option("compression", "gzip").option("lineSep", END.decode())
     .option("maxRecordsPerFile", BLOCKS_PER_ARCHIVE).text(folder))


def inflated(content: memoryview) -> Iterator[bytes]:
    """The uncompressed pieces of a gzip file of one or more members."""
    at, inflate = 0, zlib.decompressobj(31)
    while at < len(content):
        piece = content[at:at + PIECE]
        yield inflate.decompress(piece)
        at += len(piece)
        if inflate.eof:
            at -= len(inflate.unused_data)
            inflate = zlib.decompressobj(31)
            while at < len(content) and content[at] == 0:       # padding between members
                at += 1


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The WARC records of a stream, each with its final line breaks. Raises ValueError on a record
    that breaks off or has no length."""
    held = bytearray()
    more = True
    def fill(least: int) -> bool:
        nonlocal more
        while more and len(held) < least:
            piece = next(pieces, None)
            more = piece is not None
            held.extend(piece or b"")
        return len(held) >= least
    while fill(1):
        while (end := held.find(END)) < 0:
            if not fill(len(held) + 1):
                raise ValueError("archive ends inside a record's header")
        length = next((int(x.split(b":", 1)[1]) for x in bytes(held[:end]).split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
        if length is None:
            raise ValueError("record without Content-Length")
        size = end + len(END) + length + len(END)
        if not fill(size):
            raise ValueError("archive ends inside a record")
        yield bytes(held[:size])
        del held[:size]


def as_member(data: bytes) -> bytes:
    """``data`` as a gzip member that ends with a zero byte; an empty member follows one that doesn't."""
    member = gzip.compress(data, 6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", 6, mtime=0)


def header_of(record: bytes) -> dict[str, str]:
    lines = record[:record.find(END)].decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


MEMBERS = "archive string, part string, at long, value binary"


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each archive its members in order, then its index, one JSON line per record."""
    schema = pa.schema([("archive", pa.string()), ("part", pa.string()), ("at", pa.int64()), ("value", pa.binary())])
    for batch in batches:
        for name, content in zip(batch["archive"], batch["content"]):
            rows, held, index, offset = [], 0, [], 0
            for record in split_records(inflated(memoryview(content.as_buffer()))):
                member = as_member(record)
                index.append(json.dumps({"record": header_of(record)["warc-record-id"], "offset": offset, "length": len(member)}))
                rows.append((name.as_py(), "records", offset, member[:-1]))
                offset, held = offset + len(member), held + len(member)
                if held > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
            rows.append((name.as_py(), "index", 0, as_member("\n".join(index).encode())[:-1]))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def normalise_archives(spark: SparkSession, source: str, folder: str) -> None:
    """Rewrite the gzip archives in ``source`` to ``folder``: ``archive=<name>/part=records`` holds each
    archive with one member per record, ``archive=<name>/part=index`` its offsets."""
    archives = (spark.read.format("binaryFile").load(source)
                .select(F.element_at(F.split("path", "/"), -1).alias("archive"), "content"))
    (archives.mapInArrow(_members, MEMBERS).select("archive", "part", "at", F.col("value").cast("string").alias("value"))
     .sortWithinPartitions("archive", "part", "at").drop("at")
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 0).partitionBy("archive", "part").text(folder))


RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _page(name: str | None) -> int | None:
    digits = (name or "").rpartition(":")[2].rstrip(">")
    return int(digits) if digits else None


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for content in batch["content"]:
            for record in split_records(inflated(memoryview(content.as_buffer()))):
                header = header_of(record)
                block = record[record.find(END) + len(END):-len(END)]
                payload = block[block.find(END) + len(END):]
                if header["warc-type"] == "response":
                    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                else:
                    size, digest = int(header_of(block)["content-length"]), header["warc-payload-digest"].partition(":")[2]
                rows.append({"page_id": _page(header["warc-record-id"]), "payload_bytes": size, "payload_digest": digest,
                             "record_type": header["warc-type"], "refers_to": _page(header.get("warc-refers-to"))})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("record_type", pa.string()), ("refers_to", pa.int64())]))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of normalised archives. Sizes and digests are taken from the payloads themselves; a
    revisit has those of its response."""
    files = spark.read.format("binaryFile").load(folder).where("part = 'records'")
    return files.select("content").mapInArrow(_records, RECORDS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, normalise these and read them back: one row per page with its
    payload's size and digest, record type and, for revisits, the page referred to."""
    folder = run_folder(spark, "web-archives")
    write_streamed_archives(warc_records(spark, read_table(spark, data_dir, "pages")), f"{folder}/streamed")
    normalise_archives(spark, f"{folder}/streamed", f"{folder}/normalised")
    return read_archives(spark, f"{folder}/normalised")
