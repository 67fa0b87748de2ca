"""Pack documents into as few sequences of bounded length as best fit finds.

Best fit depends only on how many pieces of each length there are.  So the sequences are
planned over that histogram, which is no longer than a sequence, however many documents
there are.  The plan gives slots to the first, second, … piece of each length, and the
pieces take them by joining on their rank within their length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearvote.llm.tokens import byte_level_ids
from nearvote.session import checkpoint_dir
from nearvote.sources.tables import table

PIECES = "doc_id bigint, piece int, start bigint, length int, ids binary, task int, place bigint"
SLOTS = ("length", "first_rank", "pieces", "first_sequence", "offset")


def plan_slots(counts: np.ndarray, length: int) -> list[tuple[int, int, int, int, int]]:
    """Slots for `counts[n]` pieces of each length `n`, as rows of `SLOTS`.

    A row places `pieces` pieces, from `first_rank` on, at the same `offset` of consecutive
    sequences.  Longer pieces go first.  Each goes where the least space is left that holds it,
    or else begins a sequence.  Sequences that were filled alike stay together as one range.
    """
    slots, sequences = [], 0
    free: list[list[tuple[int, int]]] = [[] for _ in range(length + 1)]  # ranges (first sequence, how many) by space left
    for size in range(length, 0, -1):
        rank, left = 0, int(counts[size])

        def fill(first: int, many: int, space: int) -> tuple[int, int]:
            """Put pieces into a range of sequences; returns how many sequences and pieces that took."""
            each = space // size
            whole, extra = min(many, left // each), 0
            at = rank
            if whole:
                for k in range(each):
                    slots.append((size, at, whole, first, length - space + k * size))
                    at += whole
                free[space - each * size].append((first, whole))
            if whole < many and (extra := left - whole * each):
                for k in range(extra):
                    slots.append((size, at + k, 1, first + whole, length - space + k * size))
                free[space - extra * size].append((first + whole, 1))
            return whole + (extra > 0), whole * each + extra

        for space in range(size, length):
            ranges, free[space] = free[space], []
            for first, many in ranges:
                used = placed = 0
                if left:
                    used, placed = fill(first, many, space)
                    rank, left = rank + placed, left - placed
                if used < many:
                    free[space].append((first + used, many - used))
            if not left:
                break
        if left:
            opened, _ = fill(sequences, -(-left // (length // size)), length)
            sequences += opened
    return slots


def cut_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int, width: int, id_col: str, text_col: str) -> DataFrame:
    """Documents' ids in pieces of at most `length`, with their `place` among those of that length in their `task`.

    Only the first piece of a document can be shorter than `length`.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = byte_level_ids(tokenizer), TaskContext.get().partitionId()
        seen = [0] * (length + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.frombuffer(words.encode(text.as_py()) + end, "<u4").astype(f"<u{width}")
                first = (len(ids) - 1) % length + 1
                for piece, stop in enumerate(range(first, len(ids) + 1, length)):
                    start = max(0, stop - length)
                    size = stop - start
                    rows.append((doc_id, piece, start, size, ids[start:stop].tobytes(), task, seen[size]))
                    seen[size] += 1
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], NAMES)

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, PIECES)


TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64())
NAMES = [c.split()[0] for c in PIECES.split(", ")]


def wide_ids(pieces: DataFrame, width: int) -> DataFrame:
    """The same rows with `ids` as unsigned 32-bit integers instead of `width` bytes each."""
    if width == 4:
        return pieces
    at = pieces.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = [np.frombuffer(x.as_buffer(), f"<u{width}").astype("<u4").tobytes() for x in b.column(at)]
            yield b.set_column(at, "ids", pa.array(ids, pa.binary()))

    return pieces.mapInArrow(run, pieces.schema)


def pack_best_fit(
    docs: DataFrame, tokenizer: str, *, length: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of documents in sequences of at most `length` tokens: `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id`, `offset`.

    `tokenizer` is a byte-level one, and each document's ids are followed by `end_id`.  Only
    documents longer than a sequence are cut.  `start` counts the ids of the document before a
    piece, `ids` are little-endian unsigned 32-bit integers, and `offset` is the place in the
    sequence, without gaps.  Null and empty texts consist of `end_id` alone; null ids stay null;
    repeated rows are packed each time; an empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    width = 2 if max(end_id, *byte_level_ids(tokenizer).tokenizer.get_vocab().values()) < 1 << 16 else 4
    # each text is tokenized once; a piece keeps its place even if an executor is lost later
    pieces = cut_pieces(docs, tokenizer, length, end_id, width, id_col, text_col).checkpoint()
    found = pieces.groupBy("task", "length").agg(F.count("*").alias("n")).checkpoint()
    counts = np.zeros(length + 1, np.int64)
    for row in found.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row for each length
        counts[row.length] = row.n
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = found.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    plan = spark.createDataFrame(
        pa.table([pa.array(c, pa.int64()) for c in zip(*plan_slots(counts, length))] or [pa.array([], pa.int64())] * 5, SLOTS)
    )
    ranked = pieces.join(before, ["task", "length"]).withColumn("rank", F.col("before") + F.col("place"))
    last = F.col("first_rank") + F.col("pieces")
    # the plan's size depends on the length of a sequence alone
    slotted = ranked.join(F.broadcast(plan), "length").filter((F.col("rank") >= F.col("first_rank")) & (F.col("rank") < last))
    sequence = F.col("first_sequence") + F.col("rank") - F.col("first_rank")
    return wide_ids(slotted.select("doc_id", "piece", "start", "length", "ids", sequence.alias("sequence_id"), "offset"), width)


def filled_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, each piece with its length and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_best_fit(table(spark, tables, "documents"), tokenizer).select(
        "doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
