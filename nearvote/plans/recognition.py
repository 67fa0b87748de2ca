"""Recognition of query bitmaps against training bitmaps.

Samples are the usable training lines (repeats count), queries the current,
usable version of each query file.  Distances are exact squared Euclidean
distances over the 400 digits, similarity is `1 / (1 + distance)`, neighbours
are ordered by similarity descending and then sample id bytewise (line id last,
so repeated lines keep a stable order), and the vote is the one in
`nearvote.operators.voting`.

The functions taking `(spark, tables)` read the `train_bitmaps` and
`query_bitmaps` tables from the folder `tables`; the others take DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearvote.functions.names import first_char, is_ascii_digit
from nearvote.functions.vectors import BINARY_FLAG, similarity_from_squared, squared_distance_cases
from nearvote.operators import neighbors as nb
from nearvote.operators import ranking, voting
from nearvote.operators.blocks import counts_in_parts, nearest_counts_in_parts
from nearvote.sources.bitmaps import DIM, query_vectors, training_samples
from nearvote.sources.tables import table

K = 20
SAMPLE_KEY = ("line_id",)
TIE_BREAK = ("sample_id", "line_id")


bitmap_distance = squared_distance_cases(DIM)


def inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """(samples, queries) from the `train_bitmaps` and `query_bitmaps` tables of a folder."""
    samples = training_samples(table(spark, tables, "train_bitmaps"))
    queries = query_vectors(table(spark, tables, "query_bitmaps"))
    return samples, queries


def _inputs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    return inputs(spark, tables)


def _sample_side(samples: DataFrame) -> DataFrame:
    return samples.select("line_id", "sample_id", "label", BINARY_FLAG, "_svec")


def _query_side(queries: DataFrame) -> DataFrame:
    return queries.select("query_id", "_qvec")


def neighbors(samples: DataFrame, queries: DataFrame, k: int = K, dim: int = DIM) -> DataFrame:
    """The `k` nearest samples of each query: query_id, rank, sample_id, label, line_id, d2,
    distance, similarity."""
    return nb.nearest(
        _sample_side(samples),
        _query_side(queries),
        squared_distance_cases(dim),
        k,
        sample_key=SAMPLE_KEY,
        tie_break=TIE_BREAK,
    )


def classify(samples: DataFrame, queries: DataFrame, k: int = K, dim: int = DIM) -> DataFrame:
    """query_id, prediction, votes, avg_similarity."""
    return voting.classify(neighbors(samples, queries, k, dim))


# ---------------------------------------------------------------- table jobs


def classify_query_bitmaps(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Predict each query bitmap's digit by majority vote of its `k` nearest training bitmaps."""
    samples, queries = _inputs(spark, tables)
    return classify(samples, queries, k)


def nearest_neighbors_top_k(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Each query's `k` nearest training samples with rank, label, distance and similarity."""
    samples, queries = _inputs(spark, tables)
    return neighbors(samples, queries, k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "sample_id", "label", "distance", "similarity"
    )


def vote_tally(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Votes and mean similarity per query and label among the `k` nearest samples."""
    samples, queries = _inputs(spark, tables)
    return voting.tally(neighbors(samples, queries, k)).select("query_id", "label", "votes", "avg_similarity")


def nearest_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Each query's single most similar sample (ties to the lowest sample id): the 1-NN answer."""
    samples, queries = _inputs(spark, tables)
    best = neighbors(samples, queries, 1)
    return best.select("query_id", "sample_id", "label", "similarity")


PREDICTION_KS = (1, 3, 5, 7, 9, 11, 15, 20)


def predictions_by_k(spark: SparkSession, tables: str, ks: Sequence[int] = PREDICTION_KS) -> DataFrame:
    """Predictions of every query for several neighbour counts from one neighbour search."""
    samples, queries = _inputs(spark, tables)
    near = neighbors(samples, queries, max(ks))
    k_values = F.explode(F.array(*[F.lit(int(k)) for k in ks]))
    per_k = near.withColumn("k", k_values).filter(F.col("rank") <= F.col("k"))
    return voting.winner(voting.tally(per_k, ("query_id", "k")), ("query_id", "k")).select(
        "query_id", "k", "prediction", "votes", "avg_similarity"
    )


def vote_margin(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """How decisive each prediction is: winner's votes minus the runner-up label's."""
    samples, queries = _inputs(spark, tables)
    ranked = voting.ranked_labels(voting.tally(neighbors(samples, queries, k)))
    top2 = ranked.filter(F.col("label_rank") <= 2).groupBy("query_id").agg(
        F.max(F.when(F.col("label_rank") == 1, F.col("label"))).alias("prediction"),
        F.max(F.when(F.col("label_rank") == 1, F.col("votes"))).alias("winner_votes"),
        F.max(F.when(F.col("label_rank") == 2, F.col("label"))).alias("runner_up"),
        F.coalesce(F.max(F.when(F.col("label_rank") == 2, F.col("votes"))), F.lit(0).cast("bigint")).alias(
            "runner_up_votes"
        ),
    )
    return top2.withColumn("margin", F.col("winner_votes") - F.col("runner_up_votes"))


def tied_vote_queries(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Queries where several labels share the top vote count, and what broke the tie."""
    samples, queries = _inputs(spark, tables)
    votes = voting.tally(neighbors(samples, queries, k))
    w = Window.partitionBy("query_id")
    top = (
        votes.withColumn("_top", F.max("votes").over(w))
        .filter(F.col("votes") == F.col("_top"))
        .withColumn("_m", F.round("avg_similarity", voting.MEAN_DECIMALS))
        .withColumn("_best_m", F.max("_m").over(w))
    )
    out = top.groupBy("query_id").agg(
        F.first("_top").alias("top_votes"),
        F.count(F.lit(1)).alias("tied_labels"),
        F.count_if(F.col("_m") == F.col("_best_m")).alias("_n_best"),
        F.min_by("label", F.struct((-F.col("_m")).alias("m"), F.col("label").alias("l"))).alias("prediction"),
    )
    return out.filter(F.col("tied_labels") >= 2).select(
        "query_id",
        "top_votes",
        "tied_labels",
        F.when(F.col("_n_best") == 1, F.lit("mean")).otherwise(F.lit("label")).alias("decided_by"),
        "prediction",
    )


def distance_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Per query, the number of samples at each squared distance."""
    samples, queries = _inputs(spark, tables)
    counts = nb.counted_distances(_sample_side(samples), _query_side(queries), bitmap_distance)
    return counts.select("query_id", F.col("bucket").alias("squared_distance"), "samples")


def tie_at_cut_queries(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Queries whose `k`-th neighbour ties with samples left outside the top `k`."""
    samples, queries = _inputs(spark, tables)
    near = nearest_counts_in_parts(_sample_side(samples), _query_side(queries), bitmap_distance, k)
    counts = near.groupBy("query_id", F.col("d2").alias("bucket")).agg(F.sum("samples").alias("samples"))
    w = Window.partitionBy("query_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("samples").over(w)).withColumn("_before", F.col("_cum") - F.col("samples"))
    at_cut = cum.filter((F.col("_before") < k) & (F.col("_cum") > k))
    return at_cut.select(
        "query_id",
        similarity_from_squared(F.col("bucket")).alias("kth_similarity"),
        (F.lit(k) - F.col("_before")).cast("bigint").alias("tied_inside"),
        (F.col("_cum") - F.lit(k)).cast("bigint").alias("tied_outside"),
    )


def nearest_per_label(spark: SparkSession, tables: str) -> DataFrame:
    """For each query, the most similar sample of every label, and the labels ranked by it."""
    samples, queries = _inputs(spark, tables)
    best = nb.nearest_of_each(_sample_side(samples), _query_side(queries), bitmap_distance, apart="label", tie_break=TIE_BREAK)
    w = Window.partitionBy("query_id").orderBy(F.col("d2"), F.col("label"))
    return best.select(
        "query_id", "label", "sample_id", "similarity",
        F.row_number().over(w).cast("int").alias("label_rank"),
    )


def similarity_ranks(samples: DataFrame, queries: DataFrame) -> DataFrame:
    """query_id, rank, label, similarity for every (query, sample) pair."""
    placed = ranking.positions(samples, queries, DIM)
    return placed.select("query_id", F.col("position").alias("rank"), "label", similarity_from_squared(F.col("d2")).alias("similarity"))


def similarity_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Every sample ranked for every query, most similar first (ties by sample id)."""
    return similarity_ranks(*_inputs(spark, tables))


def score_stage(spark: SparkSession, tables: str) -> DataFrame:
    """Every (query, sample) score listed by sample id, then similarity: the first stage output."""
    return score_positions(*_inputs(spark, tables))


def score_positions(samples: DataFrame, queries: DataFrame, **block_sizes: int) -> DataFrame:
    """query_id, position, sample_id, label, distance, similarity; positioned by sample id, then similarity.

    A sample id may have any number of rows, as a merged file has.
    """
    placed = ranking.positions(samples, queries, DIM, group="sample_id", **block_sizes)
    return nb.with_similarity(placed).select("query_id", "position", F.col("grp").alias("sample_id"), "label", "distance", "similarity")


# ------------------------------------------------------------ evaluation


def _evaluated(predictions: DataFrame) -> DataFrame:
    true_label = first_char("query_id")
    return predictions.withColumn("true_label", true_label).filter(is_ascii_digit("true_label"))


def holdout_accuracy(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Accuracy on the labelled query files, per true label and overall ('all')."""
    samples, queries = _inputs(spark, tables)
    ev = _evaluated(classify(samples, queries, k))
    return accuracy_table(ev, "true_label", "prediction", "true_label", "queries")


def accuracy_table(df: DataFrame, truth: str, prediction: str, out_key: str, count_name: str) -> DataFrame:
    """Per-truth and overall ('all') counts, correct predictions and accuracy via rollup."""
    correct = (F.col(truth) == F.col(prediction)).cast("bigint")
    rolled = df.rollup(F.col(truth).cast("string").alias("_t")).agg(
        F.count(F.lit(1)).alias(count_name), F.sum(correct).alias("correct")
    )
    return rolled.select(
        F.coalesce(F.col("_t"), F.lit("all")).alias(out_key),
        count_name,
        "correct",
        (F.col("correct") / F.col(count_name)).alias("accuracy"),
    )


def confusion_matrix(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Counts of (true label, predicted label) over the labelled query files."""
    samples, queries = _inputs(spark, tables)
    ev = _evaluated(classify(samples, queries, k))
    return ev.groupBy("true_label", "prediction").agg(F.count(F.lit(1)).alias("queries"))


def misclassified_queries(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Labelled queries predicted wrongly, with the winner's and the true label's votes."""
    samples, queries = _inputs(spark, tables)
    votes = voting.tally(neighbors(samples, queries, k))
    won = _evaluated(voting.winner(votes)).filter(F.col("prediction") != F.col("true_label"))
    true_votes = votes.select("query_id", F.col("label").alias("true_label"), F.col("votes").alias("true_votes"))
    out = won.join(true_votes, ["query_id", "true_label"], "left")
    return out.select(
        "query_id", "true_label", "prediction",
        F.col("votes").alias("winner_votes"),
        F.coalesce("true_votes", F.lit(0).cast("bigint")).alias("true_votes"),
    )


def label_pair_similarity(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and best similarity between every true query label and training label."""
    samples, queries = _inputs(spark, tables)
    q = _evaluated(queries.select("query_id", "_qvec")).select(
        "query_id", "true_label", "_qvec"
    )
    counts = counts_in_parts(_sample_side(samples), q, bitmap_distance, "true_label", "label")
    similarity = similarity_from_squared(F.col("d2"))
    return counts.groupBy("true_label", F.col("label").alias("sample_label")).agg(
        F.sum("samples").alias("pairs"),
        (F.sum(similarity * F.col("samples")) / F.sum("samples")).alias("avg_similarity"),
        F.max(similarity).alias("max_similarity"),
    )


def exact_match_queries(spark: SparkSession, tables: str, k: int = K) -> DataFrame:
    """Queries identical to a training sample, and whether the vote agrees with those samples."""
    samples, queries = _inputs(spark, tables)
    matches = samples.groupBy("bitmap").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("label").alias("match_labels"),
        F.min("label").alias("_lo"),
        F.max("label").alias("_hi"),
    )
    hit = queries.select("query_id", "bitmap").join(matches, "bitmap")
    pred = classify(samples, queries, k).select("query_id", "prediction")
    out = hit.join(pred, "query_id")
    agrees = (F.col("_lo") == F.col("prediction")) & (F.col("_hi") == F.col("prediction"))
    return out.select("query_id", "matches", "match_labels", "prediction", agrees.alias("agrees"))


def query_name_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Queries named like a training sample, with how close those same-named samples are."""
    samples, queries = _inputs(spark, tables)
    same = samples.select(F.col("sample_id").alias("query_id"), "line_id", F.col("_svec")).join(
        queries.select("query_id", "_qvec"), "query_id"
    )
    d2 = bitmap_distance(nb.QVEC, nb.SVEC)
    out = same.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("sample_rows"), F.min(d2).alias("min_squared_distance")
    )
    return out.withColumn("identical", F.col("min_squared_distance") == 0)


def approx_similarity_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """p10, p50 and p90 of each query's similarity over all samples, read off its counts by distance.

    A query has few different distances, so its full score list is never gathered.
    """
    samples, queries = _inputs(spark, tables)
    counts = nb.counted_distances(_sample_side(samples), _query_side(queries), bitmap_distance)
    farthest_first = Window.partitionBy("query_id").orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("_upto", F.sum("samples").over(farthest_first)).withColumn("_all", F.sum("samples").over(Window.partitionBy("query_id")))
    similarity = similarity_from_squared(F.col("bucket"))
    quantiles = [F.min(F.when(F.col("_upto") * 10 >= F.col("_all") * tenths, similarity)).alias(f"p{tenths}0") for tenths in (1, 5, 9)]
    return placed.groupBy("query_id").agg(*quantiles)


def approx_accuracy_sampled(
    spark: SparkSession, tables: str, sample_size: int = 2_000, k: int = K, seed: int = 7
) -> DataFrame:
    """Accuracy on a uniform random sample of `sample_size` labelled queries (all of them when fewer).

    The sample is the `sample_size` queries with the smallest seeded random key,
    which Spark plans as a distributed top-n: each task keeps its own best rows.
    """
    samples, queries = _inputs(spark, tables)
    labelled = _evaluated(queries)
    picked = labelled.orderBy(F.xxhash64(F.col("query_id"), F.lit(seed))).limit(sample_size)
    pred = classify(samples, picked.drop("true_label"), k)
    ev = _evaluated(pred)
    return ev.agg(
        F.count(F.lit(1)).alias("sampled"),
        (F.sum((F.col("prediction") == F.col("true_label")).cast("bigint")) / F.count(F.lit(1))).alias("accuracy"),
    )
