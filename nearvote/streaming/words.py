"""Running word counts over text lines that arrive as files.

The count is a streaming aggregation: Spark keeps the per-word counts in its
state store under the checkpoint, so a restarted query resumes from the last
committed batch.  Each batch replaces the counts of its own words in the output
store; a batch that Spark delivers again finds its version there and is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nearvote.plans.words import count_words
from nearvote.session import checkpoint_dir
from nearvote.sources.keyed_store import KeyedStore, Table

TABLES = {"counts": Table("word string, count bigint", "word")}


def start_word_count_stream(
    spark: SparkSession,
    source: str,
    schema,
    out: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Count words of the `value` column of Parquet files landing in `source`."""
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    store = KeyedStore(spark, out, TABLES)
    checkpoint_dir(spark)

    def merge(counts: DataFrame, version: int) -> None:
        if version > store.version():
            counts = counts.checkpoint()  # one pass over the stream's state
            store.update(version, {"counts": (counts, counts)})

    writer = count_words(lines).writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    return KeyedStore(spark, out, TABLES).read("counts")
