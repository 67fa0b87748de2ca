"""Word counts with the single-space rule.

A line is split on the space character U+0020 only and every piece is a word,
including the empty pieces that leading, doubled or trailing spaces produce (an
empty line is one empty word).  Tabs, no-break spaces, case, punctuation and
Unicode form are part of the word.  Counting is a grouped aggregate with
map-side partial counts, so frequent words (the empty word above all) are
combined in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearvote.sources.tables import table

# Split patterns: a literal space for words; CRLF, CR or LF for lines.
SPACE = " "
LINE_BREAK = "\r\n|\r|\n"
TOP_WORDS = 100


def words_of(line: Column | str) -> Column:
    """The array of words of a line (split on U+0020, empty pieces kept)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, SPACE, -1)


def lines_of(text: Column | str) -> Column:
    """The lines of a text: cut at CRLF, CR or LF; a trailing break adds no line;
    null or empty text has none."""
    t = F.col(text) if isinstance(text, str) else text
    parts = F.split(t, LINE_BREAK, -1)
    trailing = t.endswith("\n") | t.endswith("\r")
    trimmed = F.when(trailing, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.when(t.isNull() | (t == ""), F.array().cast("array<string>")).otherwise(trimmed)


def explode_words(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    return lines.select(*keep, F.explode(words_of(col)).alias("word"))


def count_words(lines: DataFrame, col: str = "value", by: tuple[str, ...] = ()) -> DataFrame:
    return explode_words(lines, col, by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def document_lines(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.explode(lines_of("text")).alias("value"))


def word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct words of the text lines with their counts."""
    return count_words(table(spark, tables, "text_lines"))


def word_count_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts per text file."""
    return count_words(table(spark, tables, "text_lines"), by=("file_name",))


def word_count_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts over the document corpus, cut into lines first."""
    return count_words(document_lines(table(spark, tables, "documents")))


def top_words(spark: SparkSession, tables: str, n: int = TOP_WORDS) -> DataFrame:
    """The `n` most frequent words of the text lines with rank and share of all pieces.

    `orderBy(...).limit(n)` plans as a distributed top-n: every task keeps its
    own best `n` and only those are merged.
    """
    counts = word_count(spark, tables)
    total = _total(counts)
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    # the rank is taken over at most n rows, so a single ordered window is small
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "word",
        "count",
        (F.col("count") / F.lit(total)).alias("share"),
    )


def _total(counts: DataFrame) -> int:
    """All pieces: one number, summed map-side and fetched as a scalar."""
    return counts.agg(F.sum("count")).collect()[0][0] or 0


def approx_distinct_words(spark: SparkSession, tables: str, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct words in the text lines and in the documents (HyperLogLog++)."""
    text = explode_words(table(spark, tables, "text_lines")).agg(
        F.approx_count_distinct("word", rsd).alias("distinct_words")
    )
    docs = explode_words(document_lines(table(spark, tables, "documents"))).agg(
        F.approx_count_distinct("word", rsd).alias("distinct_words")
    )
    return text.select(F.lit("text_lines").alias("source"), "distinct_words").unionByName(
        docs.select(F.lit("documents").alias("source"), "distinct_words")
    )


def approx_top_words(spark: SparkSession, tables: str, support: float = 0.001) -> DataFrame:
    """Frequent words of the documents: every word with at least `support` of all pieces.

    Counts are combined map-side per task, and only words at or above 3/4 of the
    support survive, so the reported set holds every word at the support and
    none below half of it.  The counts reported are the combined counts.
    """
    counts = word_count_documents(spark, tables)
    frequent = counts.filter(F.col("count") >= F.lit(_total(counts) * 0.75 * support))
    return frequent.select("word", F.col("count").alias("est_count"))
