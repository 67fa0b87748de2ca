"""What recognition would have answered at an earlier time, from the training images of that time.

A training image counts from the moment it was written until a later image of the same name
replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearvote.functions.names import first_char, image_stem
from nearvote.functions.pixels import bitmap_of
from nearvote.functions.vectors import BINARY_FLAG, pack_digits
from nearvote.operators import neighbors as nb
from nearvote.operators import voting
from nearvote.plans import images
from nearvote.plans.recognition import K, bitmap_distance
from nearvote.sources.bitmaps import DIM
from nearvote.sources.tables import table


def bitmaps_of_all(pictures: DataFrame) -> DataFrame:
    """image_id, stem, modified_at and the first 400 bits of every decodable image; fewer bits stay as they are."""
    bits = F.substring(bitmap_of("data", "height", "width", "n_channels"), 1, DIM)
    return images.decodable(pictures).select("image_id", image_stem("origin").alias("stem"), "modified_at", bits.alias("bitmap"))


def with_end(versions: DataFrame) -> DataFrame:
    """Add `until`, the time at which the next image of the same stem replaces this one (null: it is the current one).

    Images of one time replace each other at once, the highest image_id last.  Days are linked by
    their first times, so a stem with very many images is sorted day by day.
    """
    day = F.to_date("modified_at")
    in_day = Window.partitionBy("stem", "_day").orderBy("modified_at", "image_id")
    days = versions.groupBy("stem", day.alias("_day")).agg(F.min("modified_at").alias("_first"))
    days = days.select("stem", "_day", F.lead("_first").over(Window.partitionBy("stem").orderBy("_day")).alias("_next"))
    rows = versions.withColumn("_day", day).withColumn("_later", F.lead("modified_at").over(in_day))
    return rows.join(days, ["stem", "_day"]).withColumn("until", F.coalesce("_later", "_next")).drop("_day", "_later", "_next")


def answers_over_time(training: DataFrame, asked: DataFrame, k: int = K) -> DataFrame:
    """Classify every image of `asked` by the training images of its own time, and by the current ones.

    Returns image_id, query_id (the stem), samples (how many there were), prediction, votes,
    avg_similarity and current_prediction.  Without samples the predictions are null.
    """
    enough = F.length("bitmap") == DIM
    samples = with_end(bitmaps_of_all(training)).filter(enough).select(
        F.col("image_id").alias("line_id"), F.col("stem").alias("sample_id"), first_char("stem").alias("label"), F.lit(True).alias(BINARY_FLAG),
        F.col("modified_at").alias("since"), "until", pack_digits("bitmap", DIM).alias(nb.SVEC),
    )
    rows = bitmaps_of_all(asked).filter(enough)
    queries = rows.select(F.col("image_id").alias("query_id"), F.col("modified_at").alias("at"), pack_digits("bitmap", DIM).alias(nb.QVEC))
    absent = (F.col("since") > F.col("at")) | F.coalesce(F.col("until") <= F.col("at"), F.lit(False))

    def not_there(sample, query):
        return (sample("since") > query("at")) | (sample("until") <= query("at"))

    def search(among: DataFrame, exclude=None) -> DataFrame:
        near = nb.nearest(among, queries, bitmap_distance, k, sample_key=("line_id",), tie_break=("sample_id", "line_id"), exclude=exclude)
        return voting.classify(near).withColumnRenamed("query_id", "image_id")

    then, now = search(samples, not_there), search(samples.filter("until is null"))
    times = nb.all_pairs(samples.select("line_id", "since", "until"), queries.select("query_id", "at"), q_blocks=nb.pair_plan(queries).q_blocks)
    there = times.filter(~absent).groupBy(F.col("query_id").alias("image_id")).agg(F.count("*").alias("samples"))
    out = rows.select("image_id", F.col("stem").alias("query_id")).join(there, "image_id", "left").join(then, "image_id", "left")
    out = out.join(now.select("image_id", F.col("prediction").alias("current_prediction")), "image_id", "left")
    return out.withColumn("samples", F.coalesce("samples", F.lit(0).cast("bigint"))).select(
        "image_id", "query_id", "samples", "prediction", "votes", "avg_similarity", "current_prediction"
    )


def predictions_as_of_query_time(spark: SparkSession, tables: str) -> DataFrame:
    """The answer each query image would have got when it was written, beside today's answer."""
    return answers_over_time(table(spark, tables, "train_images"), table(spark, tables, "query_images"))
