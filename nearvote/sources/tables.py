"""Reading the input tables of a recognition site: one Parquet dataset per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hash-spread a table that arrives in fewer partitions than there are cores.

    A small Parquet file scans as one or two partitions, which would put all
    per-row work on one core.  Large inputs already have many partitions and
    are left alone, so this never adds a shuffle at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *[F.col(c) for c in key])
