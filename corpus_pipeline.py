"""Turn a corpus of documents into packed training sequences.

Each stage takes the documents that the one before it kept, stored as Parquet, and all
but the last return rows with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.llm.decontamination import contained_items
from nearvote.llm.packing import pack
from nearvote.llm.simhash import near_duplicates
from nearvote.llm.tokens import default_tokenizer
from nearvote.llm.toxicity import TOXIC, learned_lexicon, toxicity
from nearvote.session import job_folder
from nearvote.sources.tables import table


def _rows(docs: DataFrame) -> DataFrame:
    """`row`, a number of its own for each stored row, `text`, and the whole row as `doc`."""
    return docs.select(F.monotonically_increasing_id().alias("row"), "text", F.struct("*").alias("doc"))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic; null and empty texts stay."""
    scored = toxicity(_rows(docs), learned_lexicon(spark, sf_dir))
    return scored.filter(F.col("toxicity") < TOXIC).select("doc.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first stored row of each class of near copies.

    Ids play no part, so rows without one, and different texts under one id, all stay.  `docs`
    are read from files, which gives a row the same number each time.
    """
    rows = _rows(docs)
    kept = near_duplicates(rows, shingle=4, distance=4, id_col="row").filter("doc_id = component_id")
    return rows.join(kept.select(F.col("doc_id").alias("row")), "row", "left_semi").select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows, read from files, whose text holds a benchmark item."""
    rows = _rows(docs)
    leaks = contained_items(rows, table(spark, sf_dir, "benchmark"), id_col="row").select(F.col("doc_id").alias("row")).distinct()
    return rows.join(leaks, "row", "left_anti").select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens; each row is a piece with its ids."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    folder, docs = job_folder(spark, "corpus"), table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
