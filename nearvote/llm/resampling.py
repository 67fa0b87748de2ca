"""Draw the documents of a corpus that read most like a set of target texts.

A text's features are its runs of consecutive words, hashed into buckets.  A bucket's gain
tells how much more often its features occur in the target than in the corpus, and a
document's weight is the mean gain of its features.  Adding Gumbel noise to the weights and
taking the highest sums draws documents without replacement, each in proportion to the
exponential of its weight.  The noise depends only on the seed and the document's id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearvote.llm.crc_spans import crc32_spans
from nearvote.session import checkpoint_dir
from nearvote.sources.tables import table

BUCKETS = 10_000
#: Gains, weights, noise and scores are whole thousandths.
SCALE = 1000
#: Bytes of text whose words are found at once.
STEP_BYTES = 1 << 22

# The bytes of words: ASCII letters in lower case, digits, and all bytes of other characters.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def feature_buckets(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each feature, the number of the text it is from, and the words of each text.

    Features are runs of 1 to `longest` words, joined by one space.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
    inside = WORD_BYTES[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    begins, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    words = np.diff(np.searchsorted(begins, text_ends), prepend=0)
    text = np.repeat(np.arange(len(texts)), words)
    if longest > 1:  # put exactly one space between words
        kept = inside.copy()
        kept[ends] = True
        data = np.where(inside, data, 32).astype(np.uint8)[kept]
        sizes = ends - begins
        ends = np.cumsum(sizes + 1) - 1
        begins = ends - sizes
    found, owner = [], []
    for run in range(1, longest + 1):
        within = np.flatnonzero(text[: len(text) - run + 1] == text[run - 1:])
        found.append(crc32_spans(data, begins[within], ends[within + run - 1]) % np.uint32(buckets))
        owner.append(text[within])
    return np.concatenate(found), np.concatenate(owner), words


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts of some rows at a time; `text` is the last column."""
    ids, texts, size = [], [], 0
    for b in batches:
        for i, text in zip(b.column(0).to_pylist(), b.column(b.num_columns - 1)):
            ids.append(i)
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= STEP_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def bucket_counts(texts: DataFrame, text_col: str, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """`bucket` and `n`: how many features of all texts fall into it, summed within each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, some in _steps(batches):
            total += np.bincount(feature_buckets(some, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Each bucket's gain from the counts of `bucket_counts`: the log ratio of its shares, one added to each count."""
    counts = []
    for side in (corpus, target):
        n = np.zeros(buckets)
        for row in side.collect():  # one row for each bucket at most
            n[row.bucket] = row.n
        counts.append(n)
    s, t = counts
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int, id_col: str, text_col: str) -> DataFrame:
    """`doc_id`, `n_words`, `n_features` and `weight`, the mean gain rounded down (0 without features)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _steps(batches):
            bucket, text, words = feature_buckets(texts, longest, len(gains))
            n = np.bincount(text, minlength=len(texts))
            total = np.bincount(text, gains[bucket], len(texts)).astype(np.int64)
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(seed: int, doc_id: str) -> Column:
    """Gumbel noise in thousandths from the SHA-256 of seed and id; a null id counts as an empty one."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((h + 0.5) / float(1 << 32)))).cast("bigint")


def draw(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Add `rank`: 1, 2, 3, … for the highest scores among eligible rows, ties to smaller ids; null if undrawn.

    Counts for each score tell where its rows begin, so only rows of equal score are sorted
    together.  Scores are whole thousandths of a narrow range, and the noise spreads all
    documents, copies included, over it.
    """
    checkpoint_dir(scored.sparkSession)
    scored = scored.withColumn("eligible", eligible).checkpoint()
    counts = scored.filter("eligible").groupBy("score").agg(F.count("*").alias("n"))
    before = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = counts.select(
        "score", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("higher"), F.floor(F.sum("n").over(every) * percent / 100).alias("quota")
    ).filter("higher < quota")
    near = scored.join(places, "score", "left").withColumn("near", F.col("eligible") & F.col("quota").isNotNull())
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = near.filter("near").withColumn("rank", place)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= F.col("quota"), F.col("rank")))
    rest = near.filter("not near").withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).drop("eligible", "near", "higher", "quota")


def resample(
    docs: DataFrame, target: DataFrame, *, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = BUCKETS,
    seed: int = 2024, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
) -> DataFrame:
    """`doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank` of every document.

    `percent` of the documents with at least `min_words` words are drawn and ranked.  Null
    and empty texts have no features and weight 0.  Rows that repeat an id are drawn each
    by itself and share their noise, as all rows without an id do.  Without target texts
    rare features gain most.  An empty table gives no rows; other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, target_col, longest, buckets), buckets)
    weighed = weigh(docs, gains, longest, id_col, text_col)
    return draw(weighed.withColumn("score", F.col("weight") + gumbel_noise(seed, "doc_id")), F.col("n_words") >= min_words, percent)


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a tenth of the documents, favouring those whose words are common in benchmark texts."""
    drawn = resample(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
