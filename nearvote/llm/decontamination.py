"""Find benchmark items inside documents, however long, by containment of shingles.

A short item and a long document have few shingles in common compared with all that
the document has, so sketches of both sides would miss most items.  Only the item is
sketched: its smallest hashes (bottom-k MinHash).  Items are grouped in size classes,
and each class keeps so many hashes that a document which holds the required share of
an item must hold one of them.  Documents that hold such a hash are candidates, and an
exact comparison of shingle texts decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from nearvote.llm.words import words_of
from nearvote.session import checkpoint_dir
from nearvote.sources.tables import table

#: The filter that tasks carry has so many bits, whatever the number of items.
FILTER_BITS = 1 << 24
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(words: list[bytes], n: int) -> np.ndarray:
    """A 64-bit hash for each run of `n` words; fewer words count as one run."""
    if not words:
        return np.empty(0, "<u8")
    h = np.fromiter(map(xxh3_64_intdigest, words), "<u8", len(words))
    n = min(n, len(words))
    total = len(h) - n + 1
    out = np.full(total, n, "<u8")
    for k in range(n):
        out = (out ^ h[k:k + total]) * MIX
        out ^= out >> np.uint64(29)
    return out


def shingles(rows: DataFrame, id_col: str, text_col: str, n: int, wanted: np.ndarray | None = None) -> DataFrame:
    """`id`, `hash`, `shingle` for each distinct shingle, or for those whose bit `wanted` holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, hashes, texts = [], [], []
            for key, text in zip(b.column(0).to_pylist(), b.column(1)):
                words = words_of(text.as_py())
                found = shingle_hashes(words, n)
                if wanted is None:
                    at = np.arange(len(found))
                else:
                    bit = found & np.uint64(FILTER_BITS - 1)
                    at = np.flatnonzero(wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                if len(at):
                    at = at[np.unique(found[at], return_index=True)[1]]
                    ids += [key] * len(at)
                    hashes.append(found[at].view("<i8"))
                    texts += [b" ".join(words[i:i + n]).decode("utf-8", "replace") for i in at.tolist()]
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(np.concatenate([np.empty(0, "<i8"), *hashes])), pa.array(texts, pa.string())],
                ["id", "hash", "shingle"],
            )

    picked = rows.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary")).filter(F.col(id_col).isNotNull())
    return picked.mapInArrow(run, "id bigint, hash bigint, shingle string")


def sketches(items: DataFrame, containment: float) -> DataFrame:
    """`item_id`, `hash`: the smallest hashes of each item, as many as its size class needs.

    A class holds the items whose shingle counts have the same number of binary digits.
    """
    sizes = items.groupBy("item_id").agg(F.count("*").alias("size"), F.sort_array(F.collect_list("hash")).alias("hashes"))
    size_class = F.length(F.bin("size"))
    largest = F.pow(F.lit(2), size_class) - 1
    needed = (F.floor(largest * (1 - containment) + 1e-9) + 1).cast("int")
    return sizes.select("item_id", F.explode(F.slice("hashes", F.lit(1), needed)).alias("hash"))


def filter_of(items: DataFrame) -> np.ndarray:
    """A bit for each hash that any item has.  Its size is fixed; more items only let more other shingles pass."""
    bit = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)).cast("int")
    bytes_set = items.select(bit.alias("bit")).groupBy(F.shiftright("bit", 3).alias("at")).agg(
        F.expr("bit_or(shiftleft(1, bit & 7))").alias("bits")
    )
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    found = bytes_set.toArrow()
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out


def contained_items(
    docs: DataFrame, items: DataFrame, *, shingle: int = 5, containment: float = 0.8,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """`doc_id`, `item_id`, `shared`, `shingles` and `containment` for each item that a document holds.

    An item is held if the document has at least the given share of the item's distinct
    shingles; case and punctuation don't count.  A text with fewer words than a shingle is
    one shingle, so a very short item is found only in a document of just those words.  Null
    and empty texts hold nothing and are held nowhere; rows without an id are left out;
    rows that repeat an id count as one document or item; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    own = shingles(items, item_col, item_text_col, shingle).withColumnRenamed("id", "item_id").distinct().checkpoint()
    seen = shingles(docs, id_col, text_col, shingle, filter_of(own)).withColumnRenamed("id", "doc_id").distinct().checkpoint()
    candidates = seen.join(sketches(own, containment), "hash").select("doc_id", "item_id").distinct()
    sizes = own.groupBy("item_id").agg(F.count("*").alias("shingles"))
    # only a candidate's own shingles are compared, so a common one isn't paired with every item that has it
    shared = candidates.join(seen, "doc_id").join(own, ["item_id", "hash", "shingle"]).groupBy("doc_id", "item_id").agg(F.count("*").alias("shared"))
    return (
        shared.join(sizes, "item_id")
        .withColumn("containment", F.col("shared") / F.col("shingles"))
        .filter(F.col("containment") >= containment)
        .select("doc_id", "item_id", "shared", "shingles", "containment")
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold at least 80% of a benchmark item's 5-word shingles."""
    return contained_items(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
