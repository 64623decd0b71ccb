"""Conversion of legacy ARC web archives to WARC, and readers for both.

An ARC file opens with a version block that says which fields its header lines have:
five in version 1, ten in version 2. Each record is such a line and as many bytes as it
declares. ARC has no record identifiers, types or WARC digests, so the converter makes
them: identifiers from the record's key and payload digest, timestamps from the 14-digit
archive date, and the type from the content. A payload of ``revisit_bytes`` or more that
several records share is stored once; the others become revisits that refer to it.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.storage import stored

#: Fields of a record's header line by version of the format.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
_CHUNK = 1 << 24
_BATCH_ROWS = 500


def _in_chunks(records: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Frames of limited size from records whose last field is the payload."""
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record[-1] or b"")
        if size > _CHUNK or len(held) >= _BATCH_ROWS:
            yield pd.DataFrame(held, columns=columns)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def _unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def _split_http(body: bytes) -> tuple[bytes, bytes]:
    """HTTP header block (with its blank line) and entity body; no header if it isn't HTTP."""
    if body[:5] != b"HTTP/":
        return b"", body
    end = body.find(b"\r\n\r\n")
    return (body, b"") if end < 0 else (body[:end + 4], body[end + 4:])


def parse_arc(content: bytes, name: str = "") -> Iterator[tuple]:
    """(file, place, url, ip, date, mime, http header, payload) of each record of an ARC file.

    A record cut short by the end of the file keeps the bytes that are there. A header line
    that does not fit the announced version raises ValueError with its place.
    """
    data, at, fields = _unpacked(content), 0, ARC_FIELDS[b"1"]
    while at < len(data):
        if data[at:at + 1] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].rstrip(b"\r")
        opening = line.startswith(b"filedesc://")
        parts = line.rsplit(b" ", len(ARC_FIELDS[b"1"] if opening and line.count(b" ") < 9 else fields) - 1)
        if not parts[-1].isdigit() or len(parts) < 5:
            raise ValueError(f"{name}: no ARC header at byte {at}: {line[:80]!r}")
        body = data[end + 1:end + 1 + int(parts[-1])]
        if opening:
            version = body.split(b" ", 1)[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"{name}: unknown ARC version {version[:20]!r}")
            fields = ARC_FIELDS[version]
        else:
            got = {k: v.decode("utf-8", "replace") for k, v in zip(fields, parts)}
            yield (name, at, got["url"], got["ip"], got["date"], got["mime"], *_split_http(body))
        at = end + 1 + int(parts[-1])


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the ARC files (plain or gzip) under ``path``, version blocks left out."""
    columns = ["file", "place", "url", "ip", "date", "mime", "http_header", "payload"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, content in zip(frame["path"], frame["content"]):
                yield from _in_chunks(parse_arc(content, name), columns)

    return (_files(spark, path).mapInPandas(
        run, "file string, place long, url string, ip string, date string, mime string, "
             "http_header binary, payload binary"))


def _files(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile").load(path).select("path", "content"))


def record_id(key: Column, digest: Column) -> Column:
    """A version 8 UUID that holds the 64-bit key and the beginning of the digest."""
    h = F.lower(F.lpad(F.hex(key), 16, "0"))
    return F.concat(F.lit("<urn:uuid:"), h.substr(1, 8), F.lit("-"), h.substr(9, 4), F.lit("-8"), h.substr(13, 3),
                    F.lit("-8"), h.substr(16, 1), digest.substr(1, 2), F.lit("-"), digest.substr(3, 12), F.lit(">"))


def key_of(identifier: Column) -> Column:
    """The key inside a ``record_id``; null for null."""
    plain = F.regexp_extract(identifier, "uuid:([0-9a-f-]+)", 1)
    h = F.concat(plain.substr(1, 8), plain.substr(10, 4), plain.substr(16, 3), plain.substr(21, 1))
    return F.conv(h, 16, -10).cast("long")


def write_warc(records: DataFrame, path: str, revisit_bytes: int = 1000) -> None:
    """Write records as gzip WARC files under the new folder ``path``.

    ``records`` has the columns of ``read_arc`` and ``key``, a distinct long per record. Of
    records with equal payloads of at least ``revisit_bytes``, the one with the largest key
    is stored whole. A null payload counts as empty.
    """
    payload = F.coalesce("payload", F.lit(b""))
    known = records.withColumn("payload", payload).withColumns(
        {"digest": F.sha1("payload"), "size": F.length("payload").cast("long")})
    originals = stored(known.filter(F.col("size") >= revisit_bytes).groupBy("digest")
                       .agg(F.max("key").alias("original"), F.count("*").alias("n"))
                       .filter("n > 1").drop("n"), "originals")
    joined = known.join(originals, "digest", "left")
    again = F.coalesce(F.col("original") != F.col("key"), F.lit(False)) & (F.col("size") >= revisit_bytes)
    http = F.length("http_header") > 0
    kind = F.when(again, "revisit").when(http, "response").otherwise("resource")
    stamp = F.date_format(F.try_to_timestamp(F.rpad("date", 14, "0"), F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    block = F.concat(F.coalesce("http_header", F.lit(b"")), F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    end = F.lit("\r\n")
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), kind,
        F.lit("\r\nWARC-Record-ID: "), record_id(F.col("key"), F.col("digest")),
        F.lit("\r\nWARC-Date: "), F.coalesce(stamp, F.lit("1970-01-01T00:00:00Z")),
        F.lit("\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("urn:unknown")),
        F.lit("\r\nWARC-IP-Address: "), F.coalesce("ip", F.lit("0.0.0.0")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nWARC-Payload-Length: "), F.col("size").cast("string"), end,
        F.when(again, F.concat(
            F.lit("WARC-Refers-To: "), record_id(F.col("original"), F.col("digest")),
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\n")))
        .otherwise(F.lit("")),
        F.lit("Content-Type: "), F.when(http, "application/http; msgtype=response").otherwise(
            F.coalesce("mime", F.lit("application/octet-stream"))),
        F.lit("\r\nContent-Length: "), F.length(block).cast("string"), F.lit("\r\n\r\n"))
    # The text writer adds the last line feed of the record's closing blank lines.
    (joined.select(F.concat(F.encode(header, "UTF-8"), block, F.lit(b"\r\n\r")).cast("string").alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\n").text(path))


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, key: Column | None = None,
                revisit_bytes: int = 1000) -> None:
    """Convert the ARC files under ``arc_path`` to WARC files under the new folder ``warc_path``.

    ``key`` identifies a record (a distinct long over the columns of ``read_arc``); by
    default it is a hash of the file's name and the record's place.
    """
    records = read_arc(spark, arc_path)
    write_warc(records.withColumn("key", F.xxhash64("file", "place") if key is None else key),
               warc_path, revisit_bytes)


def parse_warc(content: bytes, name: str = "") -> Iterator[tuple]:
    """(record id, type, date, uri, digest, payload length, refers to, http header, payload)
    of each record of a WARC file; revisits have no payload."""
    data, at = _unpacked(content), 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if end < 0 or not lines[0].startswith("WARC/"):
            raise ValueError(f"{name}: no WARC header at byte {at}")
        got = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        size = int(got["content-length"])
        header, payload = _split_http(data[end + 4:end + 4 + size])
        kind = got["warc-type"]
        yield (got["warc-record-id"], kind, got.get("warc-date"), got.get("warc-target-uri"),
               got.get("warc-payload-digest"), int(got.get("warc-payload-length", len(payload))),
               got.get("warc-refers-to"), header, None if kind == "revisit" else payload)
        at = end + 4 + size + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files (plain or gzip) under ``path``."""
    columns = ["record_id", "record_type", "date", "url", "declared_digest", "payload_bytes", "refers_to",
               "http_header", "payload"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, content in zip(frame["path"], frame["content"]):
                yield from _in_chunks(parse_warc(content, name), columns)

    return _files(spark, path).mapInPandas(
        run, "record_id string, record_type string, date string, url string, declared_digest string, "
             "payload_bytes long, refers_to string, http_header binary, payload binary")
