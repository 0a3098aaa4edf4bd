"""WARC archives compressed with Zstandard: written by Spark, read back record by record.

An archive begins with a skippable frame that holds the compression dictionary;
every record is a frame of its own. Spark's text writer stores the archives, so they
reach any file system that Spark knows and survive lost tasks; the separator that it
adds after an archive is itself an empty skippable frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.runtime import ship_package
from cohortkit.storage import work_dir

DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE = range(0x184D2A50, 0x184D2A60)
#: An empty skippable frame, as text.
_SEPARATOR = "P*M\x18\0\0\0\0"
_CRLF = b"\r\n"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
                 "payload_bytes bigint, payload binary")


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A compression dictionary from sample payloads; empty if they are too few to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def record_bytes(record_id: str, uri: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A response record, or a revisit record without the payload when ``refers_to`` names an earlier one."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields)
    return b"WARC/1.1\r\n" + head.encode() + _CRLF + block + _CRLF * 2


def write_archives(records: DataFrame, path: str, dictionary: bytes, archive_bytes: int = 16 << 20) -> None:
    """Write ``records`` (record_id, uri, payload, refers_to) as archives of about ``archive_bytes`` under ``path``.

    A null payload counts as empty, a null uri as an empty one. Records keep their partition's order.
    """

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        begin = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        frames, size = [begin], 0
        out = lambda: pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], ["archive"])
        for batch in batches:
            for record_id, uri, payload, refers_to in zip(*batch.columns, strict=True):
                payload = payload.as_py() or b""
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                frame = compressor.compress(
                    record_bytes(record_id.as_py(), uri.as_py() or "", payload, digest, refers_to.as_py()))
                frames.append(frame)
                size += len(frame)
                if size >= archive_bytes:
                    yield out()
                    frames, size = [begin], 0
        if size:
            yield out()

    ship_package(records.sparkSession)
    columns = [F.col("record_id"), F.col("uri"), F.col("payload").cast("binary"), F.col("refers_to")]
    (records.select(columns).mapInArrow(archive, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", _SEPARATOR).option("maxRecordsPerFile", 1).text(path))


def frame_length(data: memoryview, at: int) -> int:
    """Compressed length of the Zstandard frame at ``at``, read from its block headers."""
    import zstandard

    end = at + zstandard.frame_header_size(data[at:at + 18])
    checksum = zstandard.get_frame_parameters(data[at:at + 18]).has_checksum
    last = False
    while not last:
        if end + 3 > len(data):
            raise ValueError("the archive ends within a frame")
        block = int.from_bytes(data[end:end + 3], "little")
        last, kind, size = bool(block & 1), block >> 1 & 3, block >> 3
        end += 3 + (1 if kind == 1 else size)  # a run-length block stores one byte
    return end + 4 * checksum - at


def read_frames(data: bytes) -> Iterator[bytes]:
    """The decoded frames of an archive; raises ValueError if a frame is cut off or damaged."""
    import zstandard

    view = memoryview(data)
    at, decompressor = 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if at + 8 > len(view):
            raise ValueError("the archive ends within a frame header")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in _SKIPPABLE:
            if at + 8 + size > len(view):
                raise ValueError("the archive ends within a skippable frame")
            if at == 0 and magic == DICTIONARY_MAGIC and size:
                content = bytes(view[8:8 + size])
                if content[:4] == zstandard.FRAME_HEADER:  # the dictionary may be compressed itself
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        try:
            length = frame_length(view, at)
            if at + length > len(view):
                raise ValueError("the archive ends within a frame")
            yield decompressor.decompressobj().decompress(view[at:at + length])
        except zstandard.ZstdError as e:
            raise ValueError(f"damaged frame at byte {at}: {e}") from e
        at += length


def parse_record(record: bytes) -> tuple[str, str, str, str | None, str, int, bytes]:
    """Fields of a record as in RECORD_SCHEMA; raises ValueError if header, lengths or digest don't hold."""
    head, found, rest = record.partition(_CRLF * 2)
    version, *lines = head.split(_CRLF)
    fields = {k.strip().lower(): v.strip() for k, colon, v in (x.decode().partition(":") for x in lines) if colon}
    if not found or not version.startswith(b"WARC/1.") or len(fields) != len(lines):
        raise ValueError("not a WARC record header")
    missing = {"warc-type", "warc-record-id", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"WARC header without {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != _CRLF * 2:
        raise ValueError("Content-Length doesn't fit the record")
    http, found, payload = rest[:length].partition(_CRLF * 2)
    lengths = [int(v) for k, _, v in (x.partition(b":") for x in http.split(_CRLF)) if k.lower() == b"content-length"]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = fields["warc-type"]
    if kind == "response" and (lengths != [len(payload)]
                               or digest != base64.b32encode(hashlib.sha1(payload).digest()).decode()):
        raise ValueError("the payload doesn't fit its length or digest")
    refers_to = fields.get("warc-refers-to")
    return (fields["warc-record-id"].strip("<>"), kind, fields.get("warc-target-uri", ""),
            refers_to.strip("<>") if refers_to else None, digest, lengths[0] if lengths else len(payload), payload)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """All records of the archives under ``path`` (see RECORD_SCHEMA); without ``payload`` that column is null.

    A damaged archive fails the job. A revisit record has no payload of its own; its length is that
    of the payload that it refers to.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for frame in read_frames(content.as_py()):
                    *fields, body = parse_record(frame)
                    rows.append((*fields, body if payload else None))
                    size += len(body) if payload else 200
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    ship_package(spark)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD_SCHEMA)


def mark_revisits(pages: DataFrame, key: str, payload: Column, min_bytes: int = 0) -> DataFrame:
    """Add ``first``: the smallest ``key`` with the same payload, or null for that row itself.

    Payloads under ``min_bytes`` bytes are never marked. Only keys of payloads that occur more than
    once are looked up.
    """
    digest = F.when(F.octet_length(payload) >= min_bytes, F.sha1(payload))
    hashed = pages.withColumn("_digest", digest)
    repeated = (hashed.where("_digest is not null").groupBy("_digest")
                .agg(F.min(key).alias("first"), F.count("*").alias("_n")).where("_n > 1").select("_digest", "first"))
    joined = hashed.join(repeated, "_digest", "left").drop("_digest")
    return joined.withColumn("first", F.when(F.col("first") != F.col(key), F.col("first")))


def archive_pages(pages: DataFrame, path: str, sample: int = 400) -> None:
    """Write one record per page (page_id, url, html) as archives; equal pages revisit the smallest page_id.

    The dictionary is trained on ``sample`` pages of up to 64 KB each.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    known = pages.select(F.substring("payload", 1, 64 << 10).alias("payload")).limit(sample).collect()
    name = lambda key: F.concat(F.lit("urn:page:"), key.cast("string"))
    records = mark_revisits(pages, "page_id", F.col("payload")).select(
        F.coalesce(name(F.col("page_id")), F.lit("urn:page:none")).alias("record_id"), F.col("url").alias("uri"), "payload",
        name(F.col("first")).alias("refers_to"))
    write_archives(records, path, train_dictionary([bytes(r.payload) for r in known]))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a folder under the checkpoint folder, and list the records read back from it."""
    path = work_dir(spark, "warc")
    archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), path)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("bigint")
    return read_archives(spark, path, payload=False).select(
        number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number(F.col("refers_to")).alias("refers_to"))
