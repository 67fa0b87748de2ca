"""Store the token ids of a corpus as entropy-coded files, and read them back in parallel.

A folder holds `frequencies` (how often each id occurs in the whole corpus) and `blocks`:
files of independent blocks in ascending document order.  A block is a length, an index
of its documents and their ids, coded by `nearvote.llm.rans`.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearvote.llm import rans
from nearvote.llm.files import list_files, open_file, write_binary
from nearvote.llm.tokens import default_tokenizer, token_ids, word_ids
from nearvote.session import checkpoint_dir, job_folder
from nearvote.sources.tables import table

BLOCK_TOKENS = 1 << 20
BLOCKS_PER_FILE = 32
BLOCK_END = b"\nTOKBLOCK\n"
HEAD = "<QQQ"  # bytes of the index, bytes of the coded ids, number of ids
HEAD_SIZE = struct.calcsize(HEAD)


def _highest_id(tokenizer: str, end_id: int) -> int:
    return max(end_id, *word_ids(tokenizer).tokenizer.get_vocab().values())


def id_counts(tokens: DataFrame, width: int, highest: int) -> DataFrame:
    """`id` and `count` over all `ids` (integers of `width` bytes), summed within each task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(highest + 1, np.int64)
        for b in batches:
            ids = np.frombuffer(b"".join(b.column(0).to_pylist()), f"<u{width}")
            total += np.bincount(ids, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "count"])

    return tokens.select("ids").mapInArrow(run, "id bigint, count bigint").groupBy("id").agg(F.sum("count").alias("count"))


def _frequency_table(spark: SparkSession, folder: str) -> rans.Table:
    """The shared table; it has at most as many rows as the tokenizer has ids."""
    rows = spark.read.parquet(f"{folder}/frequencies").toArrow()
    return rans.Table(rows["id"].to_numpy(), rows["count"].to_numpy())


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, *, end_id: int = 1) -> None:
    """Encode all documents into `folder`, in ascending order of `doc_id`, nulls first.

    Null texts count as empty; repeated rows are stored each time; an empty table gives
    files without blocks.  Each text is tokenized once: its ids are checkpointed, as both
    the frequencies and the blocks need them.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    highest = _highest_id(tokenizer, end_id)
    width = 2 if highest < 1 << 16 else 4
    tokens = token_ids(docs, tokenizer, width=width, end_id=end_id).checkpoint()
    id_counts(tokens, width, highest).coalesce(1).write.parquet(f"{folder}/frequencies")
    codes = _frequency_table(spark, folder)

    def block(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
        index = pa.record_batch(
            [pa.array(doc_ids, pa.int64()), pa.array([len(x) // width for x in ids], pa.int64())], ["doc_id", "tokens"]
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(index)
        listing = sink.getvalue().to_pybytes()
        data = np.frombuffer(b"".join(ids), f"<u{width}")
        coded = rans.encode(data, codes)
        return struct.pack(HEAD, len(listing), len(coded), len(data)) + listing + coded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, ids, size = [], [], 0
        for b in batches:
            for doc_id, own in zip(b.column(0).to_pylist(), b.column(1)):
                doc_ids.append(doc_id)
                ids.append(own.as_py())
                size += len(ids[-1]) // width
                if size >= BLOCK_TOKENS:
                    yield pa.record_batch([pa.array([block(doc_ids, ids)], pa.binary())], ["block"])
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield pa.record_batch([pa.array([block(doc_ids, ids)], pa.binary())], ["block"])

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(run, "block binary")
    write_binary(blocks, F.col("block"), f"{folder}/blocks", end=BLOCK_END, rows_per_file=BLOCKS_PER_FILE)


def block_directory(spark: SparkSession, folder: str) -> DataFrame:
    """`path`, `at`, `size` of each block and `start`, the number of ids in all blocks before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, length in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                rows, at = [], 0
                with open_file(path) as f:
                    while at < length:
                        f.seek(at)
                        index, coded, tokens = struct.unpack(HEAD, f.read(HEAD_SIZE))
                        size = HEAD_SIZE + index + coded
                        rows.append((path, at, size, tokens))
                        at += size + len(BLOCK_END)
                if rows:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["path", "at", "size", "tokens"])

    found = list_files(spark, f"{folder}/blocks").mapInArrow(run, "path string, at bigint, size bigint, tokens bigint")
    part = [F.regexp_extract("path", p, 1).cast("int") for p in (r"part-(\d+)", r"-c(\d+)")]
    before = (Window.unboundedPreceding, -1)
    files = found.groupBy("path").agg(F.sum("tokens").alias("in_file"))
    files = files.select("path", F.coalesce(F.sum("in_file").over(Window.orderBy(*part).rowsBetween(*before)), F.lit(0)).alias("base"))
    within = F.coalesce(F.sum("tokens").over(Window.partitionBy("path").orderBy("at").rowsBetween(*before)), F.lit(0))
    return found.withColumn("within", within).join(files, "path").select("path", "at", "size", (F.col("base") + F.col("within")).alias("start"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """`doc_id`, `start` (ids of all documents before it) and `ids` of every stored document."""
    codes = _frequency_table(spark, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, at, size, start in zip(*(c.to_pylist() for c in b.columns)):
                with open_file(path) as f:
                    f.seek(at)
                    data = f.read(size)
                index, _, _ = struct.unpack_from(HEAD, data)
                docs = pa.ipc.open_stream(data[HEAD_SIZE:HEAD_SIZE + index]).read_all()
                ids = rans.Block(data[HEAD_SIZE + index:]).decode(codes).astype("<u4").tobytes()
                ends = np.cumsum(docs["tokens"].to_numpy())
                begins = ends - docs["tokens"].to_numpy()
                cut = [ids[a * 4:z * 4] for a, z in zip(begins.tolist(), ends.tolist())]
                yield pa.record_batch(
                    [docs["doc_id"].combine_chunks(), pa.array(begins + start), pa.array(cut, pa.binary())], ["doc_id", "start", "ids"]
                )

    tasks = spark.sparkContext.defaultParallelism * 4
    blocks = block_directory(spark, folder).repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return blocks.mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Store the ids of all documents, read the files back and return each document's place, length and checksum."""
    folder = job_folder(spark, "token-files")
    write_token_files(table(spark, tables, "documents"), default_tokenizer(), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
