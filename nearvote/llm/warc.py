"""Web archives with a two-level capture index.

Pages are written as gzipped WARC records; a page whose payload another record holds
becomes a revisit of it.  The index lists captures by reversed-host URL key, in compressed
blocks of sorted entries.  A sparse directory names the first and last key of each block.
A lookup searches the directory, then one block, and then reads just the records it found.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.llm.files import list_files, open_file, write_binary
from nearvote.session import checkpoint_dir, job_folder
from nearvote.sources.tables import table

#: Shorter payloads are stored each time.
LEAST_SHARED_BYTES = 1000
RECORDS_PER_FILE = 4096
CAPTURES_PER_BLOCK = 3000
RECORD_END = b"\r\n\r\n"
#: A gzip member ends with the highest byte of its content's length: zero below this size.
#: The writer adds that byte after each record.
LARGE_RECORD = 1 << 24
MEMBER_END = b"\0"
BLOCK_END = b"\nCDXBLOCK\n"
CHUNK = 1 << 15
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ADDRESS = re.compile(r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)(.*)", re.S)


def header_safe(url: str | None) -> str:
    """The URL with blanks and control characters escaped, as records hold it."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")


def url_key(url: str | None) -> str:
    """`https://www.Example.org/a?b` → `org,example,www)/a?b`; what isn't a URL stays as it is."""
    url = header_safe(url)
    found = ADDRESS.fullmatch(url)
    if not found:
        return url
    host = found[1].rpartition("@")[2].lower()
    name, colon, port = host.partition(":")
    return ",".join(reversed(name.split("."))) + (f":{port}" if colon and port not in ("80", "443") else "") + ")" + (found[2] or "/")


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzipped record without its last byte, which is `MEMBER_END`; the payload is null for a revisit.

    The final line breaks of a large record are a gzip member of their own.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}"]
    head += [f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {header_safe(url)}"]
    head += [f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    content = "\r\n".join(head).encode() + b"\r\n\r\n" + block
    if len(content) + len(RECORD_END) < LARGE_RECORD:
        return gzip.compress(content + RECORD_END, 5, mtime=0)[:-1]
    return gzip.compress(content, 5, mtime=0) + gzip.compress(RECORD_END, mtime=0)[:-1]


def fields(lines: bytes) -> dict[str, str]:
    return dict(x.split(": ", 1) for x in lines.decode().split("\r\n")[1:])


def members(f) -> Iterator[tuple[int, int, bytes]]:
    """Place, length and content of each gzip member of a file, of which a small part is in memory."""
    at, rest = 0, f.read(CHUNK)
    while rest:
        start, reader, content = at, zlib.decompressobj(31), []
        while not reader.eof:
            if not rest:
                raise ValueError(f"the archive ends inside the record at {start}")
            content.append(reader.decompress(rest))
            at += len(rest) - len(reader.unused_data)
            rest = reader.unused_data or f.read(CHUNK)
        yield start, at - start, b"".join(content)


def write_archives(pages: DataFrame, folder: str, *, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write `pages` (page_id, url, html) as WARC files.

    Of pages with the same payload of at least 1000 bytes, the one with the largest
    `page_id` is a response and the others revisit it.  Null payloads are empty, and null
    ids come before all others.  Repeated rows are written each time.
    """
    checkpoint_dir(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    shared = rows.filter(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("largest"), F.count("*").alias("n"))
    shared = shared.filter("n > 1 and largest is not null").select("digest", "largest").checkpoint()
    again = F.coalesce(F.col("page_id"), F.col("largest") - 1) < F.col("largest")
    # Short payloads have no match; a key of their own keeps equal ones, such as empty pages, out of one task.
    key = F.when(F.col("size") >= LEAST_SHARED_BYTES, F.col("digest")).otherwise(F.xxhash64("page_id", "url").cast("string"))
    rows = rows.withColumn("_key", key)
    placed = rows.join(shared.withColumnRenamed("digest", "_key"), "_key", "left").withColumn("refers_to", F.when(again, F.col("largest")))
    placed = placed.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made = [record(*(c[i].as_py() for c in b.columns), date) for i in range(b.num_rows)]
            yield pa.record_batch([pa.array(made, pa.binary())], ["record"])

    made = placed.select("page_id", "url", "payload", "size", "digest", "refers_to").mapInArrow(run, "record binary")
    write_binary(made, F.col("record"), folder, end=MEMBER_END, rows_per_file=RECORDS_PER_FILE)


def write_index(spark: SparkSession, archives: str, folder: str) -> None:
    """Read all archives once and write their captures, sorted by URL key, in compressed blocks."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path in b.column(0).to_pylist():
                rows = []
                with open_file(path) as f:
                    for at, size, content in members(f):
                        if content.strip():
                            rows.append((url_key(fields(content.partition(b"\r\n\r\n")[0])["WARC-Target-URI"]), path, at, size))
                if rows:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["key", "archive", "at", "size"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in batches:
            held = pa.Table.from_batches([b]) if held is None else pa.concat_tables([held, pa.Table.from_batches([b])])
            while held.num_rows >= CAPTURES_PER_BLOCK:
                yield block(held.slice(0, CAPTURES_PER_BLOCK))
                held = held.slice(CAPTURES_PER_BLOCK)
        if held is not None and held.num_rows:
            yield block(held)

    def block(rows: pa.Table) -> pa.RecordBatch:
        ends = [rows["key"][i].as_py().encode() for i in (0, -1)]
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(rows.combine_chunks())
        data = sink.getvalue().to_pybytes()
        return pa.record_batch([pa.array([struct.pack("<IIQ", *map(len, ends), len(data)) + b"".join(ends) + data], pa.binary())], ["block"])

    schema = "key string, archive string, at bigint, size bigint"
    captures = list_files(spark, archives).select("path").repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(scan, schema)
    order = ["key", "archive", "at"]
    blocks = captures.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, "block binary")
    write_binary(blocks, F.col("block"), folder, end=BLOCK_END)


def block_directory(spark: SparkSession, index: str) -> DataFrame:
    """`file`, `at`, `size`, `first` and `last` key of each block of an index; only block heads are read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, length in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                rows, at = [], 0
                with open_file(path) as f:
                    while at < length:
                        f.seek(at)
                        first, last, data = struct.unpack("<IIQ", f.read(16))
                        keys = f.read(first + last)
                        rows.append((path, at + 16 + first + last, data, keys[:first].decode(), keys[first:].decode()))
                        at += 16 + first + last + data + len(BLOCK_END)
                if rows:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["file", "at", "size", "first", "last"])

    return list_files(spark, index).mapInArrow(run, "file string, at bigint, size bigint, first string, last string")


def look_up(spark: SparkSession, index: str, urls: DataFrame) -> DataFrame:
    """All records whose URL has the key of one of `urls` (column url).

    Returns `page_id`, `url`, `record_type`, `refers_to`, `payload_bytes`, `payload_digest` and
    `payload` (null for revisits).  A payload that doesn't fit its digest is an error.
    """
    checkpoint_dir(spark)
    directory = block_directory(spark, index).checkpoint()
    ranges = sorted((r.first, r.last, r.file) for r in directory.groupBy("file").agg(F.min("first").alias("first"), F.max("last").alias("last")).collect())
    file_firsts, file_lasts = [r[0] for r in ranges], [r[1] for r in ranges]  # one for each file of the index

    def find_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [
                (ranges[i][2], key) for key in {url_key(u.as_py()) for u in b.column(0)}
                for i in range(bisect_left(file_lasts, key), bisect_right(file_firsts, key))
            ]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string())], ["file", "key"])

    def find_blocks(keys: pa.Table, blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("at")
        firsts, lasts = blocks["first"].to_pylist(), blocks["last"].to_pylist()
        rows = [(i, k) for k in keys["key"].to_pylist() for i in range(bisect_left(lasts, k), bisect_right(firsts, k))]
        found = blocks.select(["file", "at", "size"]).take(pa.array([i for i, _ in rows], pa.int64()))
        return found.append_column("key", pa.array([k for _, k in rows], pa.string()))

    def find_captures(keys: pa.Table) -> pa.Table:
        with open_file(keys["file"][0].as_py()) as f:
            f.seek(keys["at"][0].as_py())
            captures = pa.ipc.open_stream(f.read(keys["size"][0].as_py())).read_all()
        listed = captures["key"].to_pylist()
        hits = [i for k in keys["key"].to_pylist() for i in range(bisect_left(listed, k), bisect_right(listed, k))]
        return captures.select(["archive", "at", "size"]).take(pa.array(hits, pa.int64()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, f = None, None
        for b in batches:
            rows = []
            for archive, at, size in zip(*(c.to_pylist() for c in b.columns)):
                if archive != path:
                    path, f = archive, open_file(archive)
                f.seek(at)
                rows.append(parse(gzip.decompress(f.read(size))))
            if rows:
                yield pa.Table.from_pylist([dict(zip(RECORD.names, r)) for r in rows], RECORD).combine_chunks().to_batches()[0]

    keys = urls.select("url").mapInArrow(find_files, "file string, key string").distinct()
    near = keys.groupBy("file").cogroup(directory.groupBy("file")).applyInArrow(find_blocks, "file string, at bigint, size bigint, key string")
    captures = near.groupBy("file", "at", "size").applyInArrow(find_captures, "archive string, at bigint, size bigint")
    # A capture is a few bytes here but a whole record to read, so their number decides how many tasks there are.
    captures = captures.checkpoint()
    tasks = spark.sparkContext.defaultParallelism * 2 + captures.count() // RECORDS_PER_FILE
    placed = captures.repartitionByRange(tasks, "archive", "at").sortWithinPartitions("archive", "at")
    return placed.mapInArrow(
        read, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
    )


RECORD = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)


def parse(content: bytes) -> tuple:
    """The fields of RECORD from a record's bytes."""
    head, _, block = content.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = block[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    page, target = (warc.get(k, "").removeprefix("<urn:page:").rstrip(">") for k in ("WARC-Record-ID", "WARC-Refers-To"))
    whole = warc["WARC-Type"] == "response"
    if whole and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {page} doesn't fit its digest")
    size = int(fields(http)["Content-Length"])
    return (int(page) if page else None, warc["WARC-Target-URI"], warc["WARC-Type"], int(target) if target else None, size, digest, payload if whole else None)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, index the archives and look every page up again."""
    pages, folder = table(spark, tables, "pages"), job_folder(spark, "archives")
    write_archives(pages, f"{folder}/warc")
    write_index(spark, f"{folder}/warc", f"{folder}/index")
    found = look_up(spark, f"{folder}/index", pages)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
