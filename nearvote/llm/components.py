"""Connected components of a graph whose edges never leave Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearvote.session import checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """`node` and `root` (smallest node of its component) for edges `a`, `b` of big integers.

    Each step takes the smallest label among a node's neighbours and then the label
    of that label, which doubles the distance that labels travel.  Only the number
    of changed labels reaches the driver.
    """
    checkpoint_dir(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    labels = labels.select("node", F.least("node", "least").alias("root")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("near"))
        step = labels.join(near, labels.node == near.a).select("node", F.col("root").alias("old"), F.least("root", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("root").alias("next"))
        moved = step.join(jump, "new").select("node", "old", F.least("new", "next").alias("root")).checkpoint()
        labels = moved.select("node", "root")
        if moved.filter("root != old").isEmpty():
            return labels
