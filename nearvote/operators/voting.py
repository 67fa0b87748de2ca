"""Majority vote over neighbours, with a total tie order.

Votes are counted per label; the winner has the most votes, then the higher
mean similarity rounded to 12 decimals (so that summation order cannot flip a
tie), then the lowest label.  Tallies are keyed by the query, which is how the
neighbour table is already partitioned, so neither step adds a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEAN_DECIMALS = 12


def tally(neighbors: DataFrame, group: Sequence[str] = ("query_id",), label: str = "label") -> DataFrame:
    """Votes and mean similarity per (group, label); labels without votes get no row."""
    return neighbors.groupBy(*group, label).agg(
        F.count(F.lit(1)).alias("votes"),
        F.avg("similarity").alias("avg_similarity"),
    )


def vote_order() -> list[Column]:
    """Best first: most votes, then higher rounded mean, then lowest label."""
    return [
        F.col("votes").desc(),
        F.round(F.col("avg_similarity"), MEAN_DECIMALS).desc(),
        F.col("label").asc(),
    ]


def winner(votes: DataFrame, group: Sequence[str] = ("query_id",)) -> DataFrame:
    """One row per group: `prediction`, `votes` and `avg_similarity` of the winning label."""
    key = F.struct(
        (-F.col("votes")).alias("v"),
        (-F.round(F.col("avg_similarity"), MEAN_DECIMALS)).alias("m"),
        F.col("label").alias("l"),
    )
    best = F.min_by(F.struct("label", "votes", "avg_similarity"), key)
    out = votes.groupBy(*group).agg(best.alias("_w"))
    return out.select(
        *group,
        F.col("_w.label").alias("prediction"),
        F.col("_w.votes").alias("votes"),
        F.col("_w.avg_similarity").alias("avg_similarity"),
    )


def ranked_labels(votes: DataFrame, group: Sequence[str] = ("query_id",)) -> DataFrame:
    """Votes with `label_rank`: 1 for the winner, 2 for the runner-up, and so on."""
    w = Window.partitionBy(*group).orderBy(*vote_order())
    return votes.withColumn("label_rank", F.row_number().over(w))


def classify(neighbors: DataFrame, group: Sequence[str] = ("query_id",)) -> DataFrame:
    return winner(tally(neighbors, group), group)
