"""Range reads of shared files from Spark tasks, and binary files through Spark's writer."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def open_file(path: str):
    """A seekable reader of a file, as Spark names it (`file:/…`, `hdfs://…`, `s3://…`)."""
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path[5:].lstrip("/"))
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """`path` and `length` of the data files in a folder; their content isn't read."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def write_binary(df: DataFrame, value: Column, folder: str, *, end: bytes, rows_per_file: int = 0) -> None:
    """Write one binary value per row, each followed by the bytes `end`, as flat files.

    Spark's text writer copies string bytes as they are, so its task commits give
    complete files even when executors are lost or tasks run twice.
    """
    writer = df.select(value.cast("string").alias("value")).write
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.option("encoding", "ISO-8859-1").option("lineSep", end.decode("latin-1")).text(folder)
