"""Pack documents, in order, into training sequences of bounded length.

Each Spark task packs the documents of its partition in the order it reads them.
A dynamic program over document ends, sentence ends and, in long unbroken
stretches, evenly spaced places chooses where sequences end.  It minimises the
padding plus a penalty for each cut inside a document.  The best start for a cut is
the smallest value in a sliding window, which a monotone queue keeps at its head.
A sequence whose length is a power of two needs no padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.llm.tokens import default_tokenizer, word_ids
from nearvote.sources.tables import table

# Costs in tokens of padding.
SENTENCE_CUT = 12
HARD_CUT = 96
SEQUENCE_COST = 24
#: Unbroken stretches can be cut at every so many tokens.
HARD_STEP = 128
#: Tokens that one run of the dynamic program covers; what it leaves open goes to the next.
BLOCK_TOKENS = 1_000_000

PIECES = (
    "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def cut_places(
    ids: np.ndarray, doc_ends: np.ndarray, sentence_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end, ascending from 0, and the penalty of each.

    Neighbouring positions are at most `length` tokens apart.
    """
    step = min(HARD_STEP, length)
    known = ids < len(sentence_ids)
    ends = np.flatnonzero(known & sentence_ids[np.where(known, ids, 0)]) + 1
    soft = np.union1d(np.union1d(ends, doc_ends), [0, len(ids)])
    gaps = np.diff(soft)
    extra = (gaps - 1) // step
    within = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    hard = np.repeat(soft[:-1], extra) + within * step
    places = np.union1d(soft, hard)
    penalty = np.full(len(places), SENTENCE_CUT)
    penalty[np.searchsorted(places, hard)] = HARD_CUT
    penalty[np.searchsorted(places, doc_ends)] = 0
    penalty[0] = 0
    return places, penalty


def best_cuts(places: np.ndarray, penalty: np.ndarray, length: int, final: bool) -> list[int]:
    """The cheapest ends of sequences over `places`, ascending, without the leading 0.

    If not `final`, the last sequence ends at the cheapest place within one
    sequence of the end, and the rest is left to the next block.
    """
    n = len(places)
    powers = [1 << k for k in range(length.bit_length()) if 1 << k <= length]
    exact_at, exact_from = [], []  # pairs of places a power of two apart
    for p in powers:
        at = np.searchsorted(places, places - p)
        hit = np.flatnonzero((places >= p) & (places[np.minimum(at, n - 1)] == places - p))
        exact_at.append(hit)
        exact_from.append(at[hit])
    at, src = np.concatenate(exact_at), np.concatenate(exact_from)
    order = np.argsort(at, kind="stable")
    at, src = at[order], src[order].tolist()
    first = np.searchsorted(at, np.arange(n + 1)).tolist()
    pos, pen = places.tolist(), penalty.tolist()
    cost, back = [0] * n, [0] * n
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + position, place), costs ascending
    for j in range(1, n):
        p = pos[j]
        while pos[queue[0][1]] < p - length:
            queue.popleft()
        best, i = queue[0]
        best += length - p
        for k in src[first[j]:first[j + 1]]:
            if cost[k] < best:
                best, i = cost[k], k
        cost[j], back[j] = best + pen[j] + SEQUENCE_COST, i
        entry = cost[j] + p
        while queue and queue[-1][0] >= entry:
            queue.pop()
        queue.append((entry, j))
    j = n - 1
    if not final:
        open_from = int(np.searchsorted(places, places[-1] - length, side="right"))
        j = min(range(max(1, open_from), n), key=lambda k: (cost[k] - pen[k] / 2, -k))
    cuts = []
    while j:
        cuts.append(pos[j])
        j = back[j]
    return cuts[::-1]


class _Packer:
    """Packs one partition's documents, holding about one block of ids at a time."""

    def __init__(self, sentence_ids: np.ndarray, length: int, first_sequence: int):
        self.sentence_ids, self.length, self.sequence = sentence_ids, length, first_sequence
        self.docs: list[tuple[int | None, int, int, bytes]] = []  # doc id, start, tokens of the document, ids
        self.size = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, 0, len(ids) // 4, ids))
        self.size += len(ids) // 4

    def flush(self, final: bool) -> pa.RecordBatch | None:
        if not self.docs:
            return None
        data = b"".join(d[3] for d in self.docs)
        ids = np.frombuffer(data, "<u4")
        ends = np.cumsum([len(d[3]) // 4 for d in self.docs])
        starts = np.concatenate([[0], ends[:-1]])
        cuts = np.array(best_cuts(*cut_places(ids, ends, self.sentence_ids, self.length), self.length, final))
        edges = np.union1d(np.union1d(cuts, starts), [0])
        edges = edges[edges <= cuts[-1]]
        at, stop = edges[:-1], edges[1:]
        doc = np.searchsorted(starts, at, side="right") - 1
        seq = np.searchsorted(cuts, at, side="right")
        seq_start = np.concatenate([[0], cuts])[seq]
        base = np.array([d[1] for d in self.docs])
        out = pa.record_batch(
            {
                "doc_id": pa.array([self.docs[i][0] for i in doc.tolist()], pa.int64()),
                "start": pa.array(base[doc] + at - starts[doc], pa.int64()),
                "ids": pa.array([data[a * 4:b * 4] for a, b in zip(at.tolist(), stop.tolist())], pa.binary()),
                "doc_tokens": pa.array([self.docs[i][2] for i in doc.tolist()], pa.int64()),
                "sequence_id": pa.array(self.sequence + seq, pa.int64()),
                "offset": pa.array(at - seq_start, pa.int64()),
            }
        )
        self.sequence += len(cuts)
        done = int(cuts[-1])
        rest = []
        for (doc_id, start, total, piece), a, b in zip(self.docs, starts.tolist(), ends.tolist()):
            if b > done:
                skip = max(0, done - a)
                rest.append((doc_id, start + skip, total, piece[skip * 4:]))
        self.docs, self.size = rest, int(ends[-1]) - done
        return out


def sentence_end_ids(tokenizer) -> np.ndarray:
    """For each id, whether its text ends a sentence."""
    vocabulary = tokenizer.get_vocab()
    flags = np.zeros(max(vocabulary.values()) + 1, bool)
    for text, i in vocabulary.items():
        flags[i] = text.removesuffix("</w>").endswith((".", "!", "?"))
    return flags


def pack(
    docs: DataFrame, tokenizer: str, *, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of documents in sequences of at most `length` tokens.

    Each document's ids are followed by `end_id`.  A row is one piece: `start` (ids
    of its document before it), `ids` (little-endian unsigned 32-bit integers),
    `doc_tokens` (all ids of the document), `sequence_id` and `offset` (place in the
    sequence, without gaps).  Null and empty texts consist of `end_id` alone; a null
    document id stays null; repeated rows are packed each time; an empty table gives
    no rows; other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        packer = _Packer(sentence_end_ids(words.tokenizer), length, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, words.encode(text.as_py()) + end)
                if packer.size >= BLOCK_TOKENS:
                    yield packer.flush(final=False)
        last = packer.flush(final=True)
        if last is not None:
            yield last

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(pack_partition, PIECES)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each piece with its length and checksum."""
    pieces = pack(table(spark, tables, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
