"""Delivery delays of query files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.functions.names import decode_name
from nearvote.sources.tables import table

LATE_SECONDS = 3600


def late_deliveries(lines: DataFrame, threshold_seconds: int = LATE_SECONDS) -> DataFrame:
    """Deliveries that landed more than `threshold_seconds` after they were written.

    A per-row filter, so it runs unchanged on a stream of query lines
    (`spark.readStream`) and on a stored table.
    """
    # a difference of the recorded values, so no session time zone or DST shift enters
    delay = F.timestamp_diff("MICROSECOND", F.col("written_at"), F.col("arrived_at"))
    return lines.filter(delay > threshold_seconds * 1_000_000).select(
        "line_id",
        decode_name("file_name").alias("query_id"),
        "written_at",
        "arrived_at",
        F.floor(delay / 1_000_000).cast("bigint").alias("delay_seconds"),
    )


def stream_late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Late deliveries among the stored query lines."""
    return late_deliveries(table(spark, tables, "query_bitmaps"))
