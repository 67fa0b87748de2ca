"""Document lengths in flat token files that have no index.

The files are nothing but ids, with an end id after each document.  They are read in
blocks, any of which may begin and end inside a document.  Each block gives the places
of its end ids; a running maximum over the blocks of a file then tells every block
where the document that is open at its beginning started.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearvote.llm.files import list_files, open_file
from nearvote.session import checkpoint_dir

BLOCK_BYTES = 8 << 20


def document_lengths(spark: SparkSession, folder: str, *, end_id: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """`path`, `number`, `start`, `n_tokens` and `ended` for each document in the flat files of a folder.

    `number` counts the documents of a file from 0 and `start` the ids before it there.
    `n_tokens` includes the end id.  Ids after the last end id are a document that isn't
    `ended`.  Empty files hold no documents.  A file that ends inside an id is an error.
    """
    checkpoint_dir(spark)
    block_ids = max(1, block_bytes // width)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, first, total in zip(*(c.to_pylist() for c in b.columns)):
                with open_file(path) as f:
                    f.seek(first * width)
                    ids = np.frombuffer(f.read(min(block_ids, total - first) * width), f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + first + 1
                yield pa.record_batch(
                    [pa.array([path]), pa.array([first]), pa.array([total]), pa.array([ends], pa.list_(pa.int64()))],
                    ["path", "first", "total", "ends"],
                )

    whole = F.when(F.col("length") % width == 0, F.col("length") / width).otherwise(
        F.raise_error(F.concat(F.lit("this file ends inside an id: "), "path"))
    )
    files = list_files(spark, folder).select("path", whole.cast("bigint").alias("total")).filter("total > 0")
    blocks = files.select("path", F.explode(F.expr(f"sequence(0L, total - 1, {block_ids}L)")).alias("first"), "total")
    tasks = max(spark.sparkContext.defaultParallelism * 4, int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = blocks.repartition(tasks).mapInArrow(scan, "path string, first bigint, total bigint, ends array<bigint>").checkpoint()

    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    sizes = found.select("path", "first", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    carried = sizes.select(
        "path", "first",
        F.coalesce(F.max("last").over(before), F.lit(0)).alias("open_from"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
    )
    last_block = F.col("first") + block_ids >= F.col("total")
    tail = last_block & (F.coalesce(F.array_max("ends"), "open_from") < F.col("total"))
    marks = found.join(carried, ["path", "first"]).select(
        "path", "total", "earlier", "open_from", F.when(tail, F.concat("ends", F.array("total"))).otherwise(F.col("ends")).alias("stops"),
        F.size("ends").alias("n"),
    )
    docs = marks.select("path", "earlier", "open_from", "stops", "n", F.posexplode("stops").alias("k", "stop"))
    start = F.when(F.col("k") == 0, F.col("open_from")).otherwise(F.expr("stops[k - 1]"))
    return docs.select(
        "path", (F.col("earlier") + F.col("k")).alias("number"), start.alias("start"), (F.col("stop") - start).alias("n_tokens"),
        (F.col("k") < F.col("n")).alias("ended"),
    )
