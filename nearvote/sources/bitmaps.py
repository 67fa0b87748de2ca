"""Bitmap files: one text line per sample, named `<label>_<n>`.

Lines arrive as rows `line_id, file_name, line_no, value` (a table of that shape,
or `read_bitmap_files` over a folder of text files).  A line is usable when it
starts with `dim` ASCII digits; those digits are the vector and anything after
them is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.functions.names import decode_name, first_char
from nearvote.functions.vectors import BINARY_FLAG, binary_flag, pack_digits
from nearvote.sources.numbered import read_numbered_lines
from nearvote.sources.tables import spread

DIM = 400


def is_usable(value: Column | str, dim: int = DIM) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.rlike(f"^[0-9]{{{dim}}}")


def unusable_reason(value: Column | str, dim: int = DIM) -> Column:
    """'empty', 'short' (under `dim` characters), 'non_digit', or null for a usable line."""
    v = F.col(value) if isinstance(value, str) else value
    n = F.length(v)
    return (
        F.when(n == 0, F.lit("empty"))
        .when(n < dim, F.lit("short"))
        .when(~is_usable(v, dim), F.lit("non_digit"))
    )


def digit_features(bitmap: Column | str) -> Column:
    """A digit string as `array<int>`."""
    b = F.col(bitmap) if isinstance(bitmap, str) else bitmap
    return F.split(b, "").cast("array<int>")


def read_bitmap_files(spark: SparkSession, path: str) -> DataFrame:
    """A folder of bitmap text files as lines, for samples or queries.

    Columns: line_id, file_name, line_no, value, written_at and arrived_at.  Both times are the
    file's modification time, so a file written again replaces its earlier version.
    """
    df = read_numbered_lines(spark, path)
    return df.select(
        "line_id", "file_name", F.col("line_no").cast("int").alias("line_no"), F.regexp_replace("value", "\r$", "").alias("value"),
        F.col("modified_at").alias("written_at"), F.col("modified_at").alias("arrived_at"),
    )


def scan_lines(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Type every line: sample id, label, feature vector and why it is unusable.

    Columns: line_id, sample_id, label, features (null unless usable), truncated,
    reason.
    """
    reason = unusable_reason("value", dim)
    sid = decode_name("file_name")
    return lines.select(
        "line_id",
        sid.alias("sample_id"),
        first_char(sid).alias("label"),
        F.when(reason.isNull(), digit_features(F.substring("value", 1, dim))).alias("features"),
        (F.length("value") > dim).alias("truncated"),
        reason.alias("reason"),
    )


def training_samples(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Usable training lines as samples: line_id, sample_id, label, bitmap, `_sbin`, `_svec`.

    Repeated lines stay separate samples, as they do when a file is read twice.
    `_sbin` marks 0/1 vectors with a plain expression, so the pair loop can
    split on it before packing.
    """
    sid = decode_name("file_name")
    usable = spread(lines.filter(is_usable("value", dim)), ["line_id"])
    bitmap = F.substring("value", 1, dim)
    return usable.select(
        "line_id",
        sid.alias("sample_id"),
        first_char(sid).alias("label"),
        bitmap.alias("bitmap"),
        binary_flag(bitmap).alias(BINARY_FLAG),
        pack_digits(bitmap, dim).alias("_svec"),
    )


def current_versions(lines: DataFrame) -> DataFrame:
    """The current line of each query name: latest written_at, then arrived_at, then line_id.

    Also counts deliveries and distinct values per name.  `max_by` is a plain
    aggregate, so a name delivered many times is combined map-side.
    """
    qid = decode_name("file_name")
    order = F.struct("written_at", "arrived_at", "line_id")
    row = F.struct("line_id", "value", "written_at", "arrived_at", "file_name", "line_no")
    agg = lines.withColumn("query_id", qid).groupBy("query_id").agg(
        F.max_by(row, order).alias("_cur"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("value").alias("versions"),
    )
    return agg.select("query_id", "_cur.*", "deliveries", "versions")


def query_vectors(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Valid current queries: query_id, line_id, bitmap, written_at, `_qvec`.

    A query whose current version is unusable is skipped, not replaced by an
    older version.
    """
    cur = current_versions(lines).filter(is_usable("value", dim))
    bitmap = F.substring("value", 1, dim)
    return cur.select(
        "query_id",
        "line_id",
        bitmap.alias("bitmap"),
        "written_at",
        pack_digits(bitmap, dim).alias("_qvec"),
    )
