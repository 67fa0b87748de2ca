"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints at most four bits apart have a value between them that is at most
two bits from either.  So every fingerprint emits all values within two bits, and
those that meet at a value are linked.  All fingerprints at one value are within
four bits of each other, so linking each to the next keeps every group connected
without listing its pairs.

A ball holds 2,081 values, and most documents have no near copy.  A first, smaller
round therefore sets aside the fingerprints that can't have a partner.  It drops one
third of the bits at a time: of any four differing bits, some third holds at least two,
so the other two thirds differ in two bits at most and meet within one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nearvote.llm.components import components
from nearvote.session import checkpoint_dir
from nearvote.sources.tables import table

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once.
SHINGLE_BLOCK = 1 << 16


def simhash(text: bytes | None, shingle: int) -> int:
    """The fingerprint of a UTF-8 text: bits set in over half of its shingles' XXH64 hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = min(shingle, len(words))
    total = len(words) - n + 1
    counts = np.zeros(BITS, np.int64)
    for at in range(0, total, SHINGLE_BLOCK):
        part = words[at:at + SHINGLE_BLOCK + n - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(n))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and `fp`, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = np.fromiter((simhash(t.as_py(), shingle) for t in b.column(1)), "<u8", b.num_rows)
            yield pa.record_batch([b.column(0), pa.array(fp.view("<i8"))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fp bigint")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def ball(radius: int, bits: range = range(BITS)) -> list[int]:
    """All masks that flip at most `radius` of the bits."""
    return [_signed(sum(1 << b for b in c)) for k in range(radius + 1) for c in combinations(bits, k)]


def with_possible_partner(prints: DataFrame, distance: int) -> DataFrame:
    """The distinct fingerprints `fp` but for those that surely have none within `distance` bits."""
    kept = 2 * distance // 3  # bits that may differ in the best two thirds
    keys = []
    for third in range(3):
        dropped = range(third * BITS // 3, (third + 1) * BITS // 3)
        rest = [b for b in range(BITS) if b not in dropped]
        keep = _signed(sum(1 << b for b in rest))
        keys += [F.col("fp").bitwiseAND(F.lit(keep)).bitwiseXOR(F.lit(flip)) for flip in ball((kept + 1) // 2, rest)]
    met = prints.select("fp", F.explode(F.array(*keys)).alias("key"))
    met = met.withColumn("met", F.count("*").over(Window.partitionBy("key")))
    return met.filter("met > 1").select("fp").distinct()


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs `a`, `b` of fingerprints within `distance` bits that connect all that are so linked."""
    flips = F.array(*map(F.lit, ball((distance + 1) // 2)))
    values = prints.select("fp", F.explode(flips).alias("flip"))
    values = values.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
    before = F.lag("fp").over(Window.partitionBy("value").orderBy("fp"))
    pairs = values.select(before.alias("a"), F.col("fp").alias("b")).filter("a is not null")
    return pairs.distinct().filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def near_duplicates(
    docs: DataFrame, *, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`doc_id`, `fp` and `component_id` (smallest document id that links lead to) for each row.

    Texts without words, null ones included, have fingerprint 0 and are linked like any
    other.  Repeated rows are kept.  A null document id stays null, and a component
    without any id has a null `component_id`.  An empty table gives no rows; other
    columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = components(links(with_possible_partner(prints, distance).checkpoint(), distance))
    known = prints.join(roots, prints.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = known.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = known.join(least, "root").select("fp", "component_id").checkpoint()
    return marked.join(classes, "fp").select("doc_id", "fp", "component_id")


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint over 4-word shingles and its class at 4 differing bits or fewer."""
    found = near_duplicates(table(spark, tables, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
