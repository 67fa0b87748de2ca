"""Recognition of images of any size, brought to one size first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.functions.vectors import pack_digits
from nearvote.operators import neighbors as nb
from nearvote.plans import images, recognition, sample_store
from nearvote.session import job_folder
from nearvote.sources.tables import table

SIDE = 20


def write_training_images(pictures: DataFrame, folder: str, side: int = SIDE) -> None:
    """Write training images, brought to `side` rows and columns, as a new packed sample store at `folder`.

    Images that can't be decoded are listed in its `quarantine`.
    """
    images.undecodable(pictures, "train").write.parquet(f"{folder}/quarantine")
    vector = pack_digits("bitmap", side * side).alias(nb.SVEC)
    samples = images.binarize(pictures, side).select(F.col("image_id").alias("line_id"), F.col("stem").alias("sample_id"), "label", vector)
    sample_store.write_samples(samples, folder, side * side)


def recognize_resized_images(spark: SparkSession, tables: str, side: int = SIDE) -> DataFrame:
    """Recognize query images by training images, all brought to the same size, so that none is cut off or too small.

    The query images that can't be decoded are written beside the training samples.
    """
    folder, asked = job_folder(spark, "resized"), table(spark, tables, "query_images")
    write_training_images(table(spark, tables, "train_images"), folder, side)
    images.undecodable(asked, "query").write.parquet(f"{folder}/query_quarantine")
    images.binarize(asked, side).select(F.col("stem").alias("query_id"), "bitmap").write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries")
    vectors = queries.select("query_id", pack_digits("bitmap", side * side).alias(nb.QVEC))
    found = recognition.classify(sample_store.stored_samples(spark, folder, side * side), vectors, dim=side * side)
    return queries.join(found, "query_id").select("query_id", "bitmap", "prediction", "votes", "avg_similarity")
