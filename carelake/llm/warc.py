"""Write web pages as dictionary-compressed WARC files, and read them back.

Each file begins with a skippable Zstandard frame that holds the dictionary, and every
record is a frame of its own, so one record can be read without the others. The dictionary
is trained on records of the archive itself. Spark's text writer and reader move the bytes:
an empty skippable frame, which decompressors pass over, serves as their line separator.
So archives go to any file system that Spark knows, and lost tasks are written again.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A skippable frame without content; all its bytes are ASCII.
SEPARATOR = b"\x50\x2a\x4d\x18\x00\x00\x00\x00"
_DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
_DICTIONARY_BYTES = 112_640
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORDS = "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"


def write_warc(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    archived_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    sample_rows: int = 1000,
) -> None:
    """Archive one record per page to the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest id is a response and the others are revisits that refer to it; smaller ones
    are all responses. Rows that repeat the smallest id are responses too. A NULL payload
    is empty, a NULL URL is written as ``about:blank``, and a NULL id as an empty one.

    The dictionary is trained on ``sample_rows`` records picked by hash, without those over 64 KB.
    Files are named by Spark. Other columns are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("about:blank")).alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))

    originals = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest").agg(F.min("id").alias("original"))
    )
    rows = (
        rows.join(originals, "digest", "left")
        .select(F.col("id").cast("string"), "url", "payload", "digest", F.when(
            ~F.col("original").eqNullSafe(F.col("id")), F.col("original").cast("string")).alias("refers_to"))
    )

    # Only hashes are sorted; the pages themselves are read for the picked rows alone.
    picked = pages.select(F.xxhash64(F.col(id_col), F.col(url_col)).alias("pick")).orderBy("pick").limit(sample_rows)
    highest = picked.agg(F.max("pick")).first()[0]
    sample = (
        pages.where(F.xxhash64(F.col(id_col), F.col(url_col)) <= F.lit(highest))
        .select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(url_col), F.lit("about:blank")).alias("url"),
                F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
        .where(F.octet_length("payload") <= 1 << 16)
        .limit(sample_rows).collect()
    )
    dictionary = _train([
        _record(row["id"], row["url"], bytes(row["payload"]), "0" * 40, None, archived_at) for row in sample])

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=9, dict_data=zstandard.ZstdCompressionDict(dictionary))
        head = [_dictionary_frame(dictionary)]
        for batch in batches:
            frames = head
            head = []
            for page, url, payload, digest, original in zip(*(batch[name] for name in (
                    "id", "url", "payload", "digest", "refers_to"))):
                record = _record(page.as_py(), url.as_py(), payload.as_py(), digest.as_py(), original.as_py(), archived_at)
                frames.append(_frame(compressor, record))
            yield pa.record_batch({"frame": pa.array(frames, pa.binary())})

    (
        rows.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string").alias("value"))
        .write.option("lineSep", SEPARATOR.decode()).text(path)
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read archives that ``write_warc`` wrote: one row per record, ids as text.

    Digest and length of a response are those of the payload as read. A revisit's payload is
    NULL; its digest and length are the ones written for the page it stands for.
    """
    frames = spark.read.option("lineSep", SEPARATOR.decode()).text(path).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(_DICTIONARY_MAGIC)
    dictionaries = [bytes(row["frame"])[8:] for row in frames.where(is_dictionary).distinct().collect()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [zstandard.ZstdCompressionDict(x) for x in dictionaries]
        readers = {x.dict_id(): zstandard.ZstdDecompressor(dict_data=x) for x in known}
        for batch in batches:
            records = []
            for frame in batch["frame"]:
                frame = frame.as_py()
                reader = readers[zstandard.get_frame_parameters(frame).dict_id]
                records.append(_parse(reader.decompress(frame)))
            yield pa.RecordBatch.from_pylist(records, schema)

    schema = pa.schema([
        ("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    return frames.where(~is_dictionary).mapInArrow(parse, _RECORDS)


def _dictionary_frame(dictionary: bytes) -> bytes:
    return _DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary


def _train(records: list[bytes]) -> bytes:
    """A dictionary of the records; of the records' own text if they are too few to train on.

    The dictionary is stored as it is, so it must not hold the separator, whatever the pages do.
    """
    records = [record for record in records if SEPARATOR not in record]
    while records:
        try:
            dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, records).as_bytes()
        except zstandard.ZstdError:
            dictionary = b"".join(records)[:_DICTIONARY_BYTES]
        if SEPARATOR not in _dictionary_frame(dictionary):
            return dictionary
        records.pop()
    return b"WARC/1.1\r\n"


def _frame(compressor: zstandard.ZstdCompressor, record: bytes) -> bytes:
    """Compress one record; should the separator occur by chance, blank lines after the record move it."""
    frame = compressor.compress(record)
    while SEPARATOR in frame:
        record += b"\r\n"
        frame = compressor.compress(record)
    return frame


def _record(page: str | None, url: str, payload: bytes, digest: str, original: str | None, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if original is not None else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if original is not None else 'response'}",
        f"WARC-Record-ID: <urn:page:{page or ''}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url)}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if original is not None:
        fields += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, original = (fields.get(name, "<urn:page:>")[10:-1] or None for name in ("WARC-Record-ID", "WARC-Refers-To"))
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page, "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": original,
        "payload_digest": (fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
                           else base64.b32encode(hashlib.sha1(payload).digest()).decode()),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }
