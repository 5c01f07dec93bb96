"""Web archives (WARC) with a two-level capture index.

Each record is a gzip member of its own, so it can be read by its byte range. The index has a
line for every capture, sorted by reversed host and path. The lines are kept in compressed
blocks, and the sparse directory has the first key of each block. Looking a URL up is
a binary search of the directory, one block, and one range read per capture.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import map_rows

REVISIT_BYTES = 1000
BLOCK_LINES = 2000
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the right, then path and query, in lower case."""
    try:
        parts = urlsplit((url or "").strip())
        host = parts.hostname or ""
    except ValueError:
        return (url or "").lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path + ("?" + parts.query) * bool(parts.query)).lower()


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    revisit = refers_to is not None
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archive files in ``path``.

    Of equal payloads of :data:`REVISIT_BYTES` or more, the row with the largest page_id is the
    response and the others are revisits that refer to it. A null html is an empty payload, a
    null url leaves the target out, and an empty table gives files without records.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    repeated = rows.filter(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    refers_to = F.when(F.col("response") != F.col("page_id"), F.col("response"))
    records = rows.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", refers_to)

    def build(cols: list) -> Iterator[tuple]:
        for page_id, url, html, digest, response in zip(*cols):
            member = _record(page_id, url, html.encode("utf-8", "surrogatepass"), digest, response, date)
            # Spark's text writer puts a zero byte after each row: the one that ends a member
            # of less than 16 MB anyway. Behind a larger one goes an empty member.
            yield ((member if member[-1] == 0 else member + _EMPTY_MEMBER)[:-1],)

    members = map_rows(records, build, "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", "\0").option("compression", "none").text(path)


def members(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of every gzip member."""
    at = 0
    while at < len(content):
        inflate, out, pos = zlib.decompressobj(31), [], at
        while not inflate.eof:
            if pos >= len(content):
                raise EOFError(f"archive ends within the record at byte {at}")
            out.append(inflate.decompress(content[pos:pos + 16_384]))
            pos += 16_384
        end = min(pos, len(content)) - len(inflate.unused_data)
        if data := b"".join(out):
            yield at, end - at, data
        at = end


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, int]:
    """A record's headers, its payload, and the payload's full length as the server stated it."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    stated = int(http.rpartition(b"Content-Length: ")[2])
    return headers, payload, stated


def _page(uri: str | None) -> int | None:
    return int(uri[len("<urn:page:"):-1]) if uri else None


def index_archives(spark: SparkSession, archives: str, index: str) -> None:
    """Read all records back and write their index: blocks of compressed capture lines."""
    files = spark.read.format("binaryFile").load(archives).select("path", "content")

    def captures(cols: list) -> Iterator[tuple]:
        for path, content in zip(*cols):
            for offset, length, data in members(content):
                headers, payload, stated = parse_record(data)
                kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if kind == "response" and (hashlib.sha1(payload).hexdigest(), len(payload)) != (digest, stated):
                    raise ValueError(f"damaged payload in {path} at byte {offset}")
                line = {"page_id": _page(headers["WARC-Record-ID"]), "payload_bytes": stated, "payload_digest": digest,
                        "record_type": kind, "refers_to": _page(headers.get("WARC-Refers-To")),
                        "url": headers.get("WARC-Target-URI"), "file": path, "offset": offset, "length": length}
                yield url_key(line["url"]), line["page_id"], json.dumps(line)

    def blocks(cols: list) -> Iterator[tuple]:
        for at in range(0, len(cols[0]), BLOCK_LINES):
            keys, lines = cols[0][at:at + BLOCK_LINES], cols[2][at:at + BLOCK_LINES]
            text = "\n".join(f"{k} {line}" for k, line in zip(keys, lines))
            yield keys[0], keys[-1], len(keys), zlib.compress(text.encode())

    lines = map_rows(files, captures, "key string, page_id bigint, line string")
    ordered = lines.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    map_rows(ordered, blocks, "first_key string, last_key string, n int, block binary").write.parquet(index)


def _lines(block: bytes) -> list[tuple[str, str]]:
    return [tuple(line.rsplit(" {", 1)) for line in zlib.decompress(block).decode().split("\n")]


def read_index(spark: SparkSession, index: str) -> DataFrame:
    """Every capture of an index: page_id, payload_bytes, payload_digest, record_type, refers_to,
    url, and the file, offset and length of its record."""
    schema = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
              "url string, file string, offset bigint, length bigint")

    def rows(cols: list) -> Iterator[tuple]:
        for block in cols[0]:
            for _, line in _lines(block):
                yield tuple(json.loads("{" + line).values())

    return map_rows(spark.read.parquet(index).select("block"), rows, schema)


def find_captures(spark: SparkSession, index: str, url: str) -> list[tuple[dict, bytes]]:
    """All captures of one URL, each with its record, by directory, block and range read."""
    blocks, key = spark.read.parquet(index), url_key(url)
    directory = sorted(map(tuple, blocks.select("last_key", "first_key").collect()))
    found, at = [], bisect_left(directory, (key,))
    while at < len(directory) and directory[at][1] <= key:
        last, first = directory[at]
        for row in blocks.filter((F.col("first_key") == first) & (F.col("last_key") == last)).collect():
            found += [json.loads("{" + line) for k, line in _lines(row["block"]) if k == key]
        while at < len(directory) and directory[at] == (last, first):
            at += 1
    return [(line, read_range(spark, line["file"], line["offset"], line["length"])) for line in found]


def read_range(spark: SparkSession, file: str, offset: int, length: int) -> bytes:
    """The record in a byte range of a file, from any store that Spark can read."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(offset)
        return gzip.decompress(bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length)))
    finally:
        stream.close()
