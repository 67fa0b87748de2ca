"""Nearest-neighbour classification of embedding vectors.

Rows with a null embedding or label, a length other than `dim`, or a null or
NaN element are skipped.  Held-out rows (by default `vec_id % 10 = 0`) are the
queries and all other rows the samples.  Two vector forms are supported:

* **binary** - element `x` becomes the bit `x > 0`; 64 elements pack into one
  64-bit word and the squared distance is `bit_count(q ^ s)`;
* **dense** - elements as doubles, unrolled into scalar columns.

Neighbours are ordered by similarity descending, then `vec_id` ascending.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.functions.vectors import BINARY_FLAG, DenseDistance, dense_columns, pack_bits, squared_distance_cases
from nearvote.operators import neighbors as nb
from nearvote.operators import voting
from nearvote.plans.recognition import accuracy_table
from nearvote.sources.tables import table

DIM = 64
K = 20


def default_holdout() -> Column:
    return F.col("vec_id") % 10 == 0


def valid_rows(embeddings: DataFrame, dim: int = DIM) -> DataFrame:
    e = F.col("embedding")
    ok = (
        e.isNotNull()
        & F.col("label").isNotNull()
        & (F.size(e) == dim)
        & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x))
    )
    return embeddings.filter(ok)


def with_vectors(embeddings: DataFrame, method: str, dim: int = DIM) -> DataFrame:
    """vec_id, label, `vec`: packed sign bits ('binary') or unrolled doubles ('dense')."""
    e = F.col("embedding")
    if method == "binary":
        vec = pack_bits([F.when(e.getItem(i) > 0, 1).otherwise(0) for i in range(dim)])
    elif method == "dense":
        vec = F.struct(*dense_columns(e, dim))
    else:
        raise ValueError(f"unknown method {method!r}")
    return valid_rows(embeddings, dim).select("vec_id", "label", vec.alias("vec"))


def distance_for(method: str, dim: int = DIM) -> Callable[[str, str], Column]:
    if method == "binary":
        return squared_distance_cases(dim)
    return DenseDistance(dim)


def _log_bucket(d2: Column) -> Column:
    # ordered buckets about 1% wide, used only to find each query's cut distance
    return F.floor(F.log2(d2 + F.lit(1e-300)) * 64).cast("bigint")


def bucket_for(method: str):
    return None if method == "binary" else _log_bucket


def _flag() -> Column:
    # sign bits are always 0/1, so the pair loop's digit-sample branch is pruned
    return F.lit(True).alias(BINARY_FLAG)


def split(vectors: DataFrame, holdout: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(samples, queries) with the vector columns named for the pair loop."""
    h = default_holdout() if holdout is None else holdout
    samples = vectors.filter(~h).select("vec_id", "label", _flag(), F.col("vec").alias(nb.SVEC))
    queries = vectors.filter(h).select(
        F.col("vec_id").alias("query_id"), F.col("label").alias("true_label"), F.col("vec").alias(nb.QVEC)
    )
    return samples, queries


def neighbors(samples: DataFrame, queries: DataFrame, method: str, k: int = K, exclude: nb.Exclude | None = None):
    return nb.nearest(
        samples,
        queries,
        distance_for(method),
        k,
        sample_key=("vec_id",),
        tie_break=("vec_id",),
        bucket=bucket_for(method),
        exclude=exclude,
    )


def classify(embeddings: DataFrame, method: str, k: int = K, holdout: Column | None = None) -> DataFrame:
    """query_id, true_label, prediction, votes, avg_similarity."""
    samples, queries = split(with_vectors(embeddings, method), holdout)
    won = voting.classify(neighbors(samples, queries.drop("true_label"), method, k))
    truth = queries.select("query_id", "true_label")
    return won.join(truth, "query_id")


def _embeddings(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "embeddings")


def classify_embeddings_binary(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Predict each held-out embedding's label by a `k`-neighbour vote over sign bits."""
    return classify(_embeddings(spark, tables), "binary", k).select("query_id", "prediction", "votes", "avg_similarity")


def classify_embeddings_dense(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Predict each held-out embedding's label by a `k`-neighbour vote over the real vectors."""
    return classify(_embeddings(spark, tables), "dense", k).select("query_id", "prediction", "votes", "avg_similarity")


def embeddings_neighbors_top_k(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """The `k` nearest sample rows of each held-out row on sign bits."""
    samples, queries = split(with_vectors(_embeddings(spark, tables), "binary"))
    near = neighbors(samples, queries.drop("true_label"), "binary", k)
    return near.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "label", "similarity")


def binary_dense_agreement(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Sign-bit and real-valued predictions side by side for each held-out row."""
    emb = _embeddings(spark, tables)
    b = classify(emb, "binary", k).select("query_id", "true_label", F.col("prediction").alias("binary_prediction"))
    d = classify(emb, "dense", k).select("query_id", F.col("prediction").alias("dense_prediction"))
    out = b.join(d, "query_id")
    return out.withColumn("agree", F.col("binary_prediction") == F.col("dense_prediction"))


def embeddings_holdout_accuracy(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Accuracy of sign-bit and real-valued classification per true label and overall."""
    emb = _embeddings(spark, tables)
    parts = []
    for method in ("binary", "dense"):
        acc = accuracy_table(classify(emb, method, k), "true_label", "prediction", "true_label", "queries")
        parts.append(acc.select(F.lit(method).alias("method"), "*"))
    return parts[0].unionByName(parts[1])


def embeddings_leave_one_out(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Every row classified against all other rows on sign bits; accuracy per label and overall."""
    vectors = with_vectors(_embeddings(spark, tables), "binary")
    samples = vectors.select("vec_id", "label", _flag(), F.col("vec").alias(nb.SVEC))
    queries = vectors.select(F.col("vec_id").alias("query_id"), F.col("vec").alias(nb.QVEC))
    near = neighbors(samples, queries, "binary", k, exclude=lambda sample, query: sample("vec_id") == query("query_id"))
    won = voting.classify(near)
    truth = vectors.select(F.col("vec_id").alias("query_id"), F.col("label").alias("true_label"))
    acc = accuracy_table(won.join(truth, "query_id"), "true_label", "prediction", "label", "rows")
    return acc
