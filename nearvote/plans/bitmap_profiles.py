"""Scanning, validating and profiling bitmap files before recognition.

All of these are single-pass scans or grouped aggregates whose partial
aggregation runs map-side, so a file that holds a large share of all lines (a
merged file) is combined in every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearvote.functions.names import decode_name, first_char
from nearvote.functions.vectors import BINARY_FLAG
from nearvote.operators import neighbors as nb
from nearvote.operators import voting
from nearvote.plans.recognition import SAMPLE_KEY, TIE_BREAK, accuracy_table, bitmap_distance
from nearvote.sources.bitmaps import (
    DIM,
    current_versions,
    digit_features,
    is_usable,
    scan_lines,
    training_samples,
    unusable_reason,
)
from nearvote.sources.tables import table


def training_bitmap_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every training line typed: sample id, label, digit vector, truncation and why unusable."""
    return scan_lines(table(spark, tables, "train_bitmaps"))


def query_bitmap_scan(spark: SparkSession, tables: str) -> DataFrame:
    """One current query per decoded name with its vector or reason, deliveries and versions."""
    cur = current_versions(table(spark, tables, "query_bitmaps"))
    reason = unusable_reason("value")
    return cur.select(
        "query_id",
        "line_id",
        F.when(reason.isNull(), digit_features(F.substring("value", 1, DIM))).alias("features"),
        reason.alias("reason"),
        "deliveries",
        "versions",
    )


def quarantine(lines: DataFrame, source: str, dim: int = DIM) -> DataFrame:
    """Unusable lines with the reason: source, line_id, file_name, line_no, length, reason."""
    reason = unusable_reason("value", dim)
    return lines.filter(reason.isNotNull()).select(
        F.lit(source).alias("source"),
        "line_id",
        "file_name",
        "line_no",
        F.length("value").alias("length"),
        reason.alias("reason"),
    )


def bitmap_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Every training or query line that cannot be used, with the reason, for repair."""
    train = quarantine(table(spark, tables, "train_bitmaps"), "train")
    query = quarantine(table(spark, tables, "query_bitmaps"), "query")
    return train.unionByName(query)


def compact_samples(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Usable lines as a typed sample table: line_id, sample_id, label, bitmap, ones, binary."""
    s = training_samples(lines, dim)
    return s.select(
        "line_id", "sample_id", "label", "bitmap",
        F.col("_svec.ones").alias("ones"), F.col("_svec.binary").alias("binary"),
    )


def compact_training_bitmaps(spark: SparkSession, tables: str) -> DataFrame:
    """The many small bitmap files as one typed sample table ready for scoring."""
    return compact_samples(table(spark, tables, "train_bitmaps"))


def write_sample_table(samples: DataFrame, path: str, files: int | None = None) -> None:
    """Write the compacted samples as Parquet; fails if `path` exists.

    `files` bounds the number of output files (compaction of many small inputs);
    by default each task writes one file.
    """
    out = samples if files is None else samples.repartition(files, "line_id")
    out.write.mode("errorifexists").parquet(path)


def bitmap_file_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per file: lines, usable lines, repeated lines, longest line and label."""
    lines = table(spark, tables, "train_bitmaps")
    out = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(is_usable("value").cast("bigint")).alias("usable"),
        F.count_distinct("line_no", "value").alias("_distinct"),
        F.max(F.length("value")).alias("max_length"),
    )
    return out.select(
        "file_name",
        "lines",
        "usable",
        (F.col("lines") - F.col("_distinct")).alias("repeated"),
        F.col("max_length").cast("int").alias("max_length"),
        first_char(decode_name("file_name")).alias("label"),
    )


def bit_density_by_label(spark: SparkSession, tables: str) -> DataFrame:
    """Ink (non-zero digits) per sample, summarised per label."""
    s = compact_training_bitmaps(spark, tables)
    return s.groupBy("label").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("ones").alias("avg_ink"),
        F.min("ones").cast("int").alias("min_ink"),
        F.max("ones").cast("int").alias("max_ink"),
    )


def conflicting_duplicate_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Identical training vectors carried by samples of two or more labels."""
    s = compact_training_bitmaps(spark, tables)
    out = s.groupBy("bitmap").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("label").alias("labels"),
        F.min("sample_id").alias("min_sample_id"),
    )
    return out.filter(F.col("labels") >= 2)


def self_search(samples: DataFrame, k: int, fold: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Neighbours of every sample among the others (excluding itself, or its whole fold),
    and each query's true label."""
    side = samples.select("line_id", "sample_id", "label", BINARY_FLAG, "_svec")
    if fold:
        side = side.withColumn("fold", F.pmod(F.col("line_id"), F.lit(fold)))
    q = side.select(
        F.col("line_id").alias("query_id"),
        F.col("label").alias("true_label"),
        F.col("_svec").alias(nb.QVEC),
        *([F.col("fold").alias("query_fold")] if fold else []),
    )
    own, asked = ("fold", "query_fold") if fold else ("line_id", "query_id")
    near = nb.nearest(
        side, q.drop("true_label"), bitmap_distance, k,
        sample_key=SAMPLE_KEY, tie_break=TIE_BREAK, exclude=lambda sample, query: sample(own) == query(asked),
    )
    return near, q.select("query_id", "true_label")


def leave_one_out_accuracy(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Training-set accuracy: each sample classified against all other sample rows."""
    samples = training_samples(table(spark, tables, "train_bitmaps"))
    near, truth = self_search(samples, k)
    won = voting.classify(near).join(truth, "query_id")
    return accuracy_table(won, "true_label", "prediction", "label", "samples")


def k_selection_cross_validation(spark: SparkSession, tables: str, max_k: int = 20, folds: int = 5) -> DataFrame:
    """Five-fold cross-validated accuracy for every K from 1 to `max_k`, marking the best K."""
    samples = training_samples(table(spark, tables, "train_bitmaps"))
    near, truth = self_search(samples, max_k, fold=folds)
    ks = F.explode(F.sequence(F.lit(1), F.lit(max_k)))
    per_k = near.withColumn("k", ks).filter(F.col("rank") <= F.col("k"))
    won = voting.winner(voting.tally(per_k, ("query_id", "k")), ("query_id", "k")).join(truth, "query_id")
    acc = won.groupBy("k").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum((F.col("prediction") == F.col("true_label")).cast("bigint")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("samples"))
    # at most `max_k` rows, so a single ordered window is small
    w = Window.orderBy(F.col("accuracy").desc(), F.col("k").asc())
    return acc.select(
        F.col("k").cast("int").alias("k"), "samples", "correct", "accuracy", (F.row_number().over(w) == 1).alias("best")
    )
