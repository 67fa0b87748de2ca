"""Exact nearest-neighbour search as DataFrame operators.

Inputs are a *sample* table and a *query* table, each carrying a packed vector
column (see `nearvote.functions.vectors`).  Every query is scored against every
sample; nothing is approximated.

Plan shape
----------
* **Pairing.**  When the query table is small enough to ship to every task
  (checked by counting it), it is broadcast and each sample partition scores its
  rows against all queries (`BroadcastNestedLoopJoin`); samples never move.
  Beyond that bound both sides are hashed into blocks and the block pairs are
  equi-joined, so every task scores one block of samples against one block of
  queries and no side is ever materialised whole in one place.
* **Blocks.**  Distances between digit or embedding vectors are measured for whole blocks, in
  tasks that hand on results only (see `nearvote.operators.blocks`).  What follows is for
  distances given as expressions.
* **Top-K in one full pass.**  The K-th distance among some of the samples can't be
  smaller than that among all.  So a first pass counts distances to an eighth of the
  samples, and the full pass keeps only the pairs within that bound.  Spark limits
  them to K rows per query in each task before it shuffles and ranks them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearvote.functions.vectors import BlockDistance, similarity_from_squared
from nearvote.operators.blocks import QVEC, SVEC, counts_in_parts, nearest_in_parts
from nearvote.session import checkpoint_dir
from nearvote.sources.tables import spread

# Queries at or below this many rows are broadcast to the sample scan.
DEFAULT_BROADCAST_QUERIES = 100_000
# Size of a query block when the query side is too large to broadcast.
DEFAULT_QUERY_BLOCK = 50_000
# One in so many samples gives the first bound on each query's K-th distance.
BOUND_SHARE = 8

DistanceFn = Callable[[str, str], Column]
#: Tells which pairs don't count, from a function that gives a sample's columns by name and one for a query's.
Exclude = Callable[[Callable, Callable], Column]


def _parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


class PairPlan:
    """How to pair a query side with the samples: the number of query blocks
    (0 = broadcast).  Computed once and reused by every pass."""

    def __init__(self, q_blocks: int):
        self.q_blocks = q_blocks


def pair_plan(queries: DataFrame, broadcast_queries: int = DEFAULT_BROADCAST_QUERIES) -> PairPlan:
    """Count the query side once and choose broadcast or blocked pairing."""
    n_queries = queries.count()
    q_blocks = 0 if n_queries <= broadcast_queries else max(1, math.ceil(n_queries / DEFAULT_QUERY_BLOCK))
    return PairPlan(q_blocks)


def all_pairs(samples: DataFrame, queries: DataFrame, *, q_blocks: int) -> DataFrame:
    """Cartesian product of samples and queries (`q_blocks` from `pair_plan`)."""
    if q_blocks == 0:
        return samples.crossJoin(F.broadcast(queries))
    s_blocks = max(_parallelism(samples), samples.rdd.getNumPartitions())
    q = queries.withColumn("_qb", F.pmod(F.xxhash64(*queries.columns), F.lit(q_blocks))).withColumn(
        "_sb", F.explode(F.sequence(F.lit(0), F.lit(s_blocks - 1)))
    )
    s = samples.withColumn("_sb", F.pmod(F.xxhash64(*samples.columns), F.lit(s_blocks))).withColumn(
        "_qb", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)))
    )
    return s.join(q, ["_sb", "_qb"]).drop("_sb", "_qb")


def scored_pairs(
    samples: DataFrame,
    queries: DataFrame,
    distance: DistanceFn,
    *,
    sample_key: Sequence[str],
    exclude: Column | None = None,
    broadcast_queries: int = DEFAULT_BROADCAST_QUERIES,
    plan: PairPlan | None = None,
    spread_samples: bool = True,
) -> DataFrame:
    """Every (query, sample) pair with its squared distance `d2`.

    `samples` and `queries` carry their packed vectors in `_svec` and `_qvec`.
    `exclude` drops pairs (for example a sample scored against itself).  A
    distance with cases (see `CaseDistance`) pairs each case's samples in its
    own join and unions them.
    """
    if plan is None:
        plan = pair_plan(queries, broadcast_queries)
    if spread_samples:
        samples = spread(samples, sample_key)
    cases = getattr(distance, "cases", None)
    parts = [(samples.filter(pred()), expr) for pred, expr in cases] if cases else [(samples, distance)]
    out = None
    for s, expr in parts:
        pairs = all_pairs(s, queries, q_blocks=plan.q_blocks)
        if exclude is not None:
            pairs = pairs.filter(~exclude)
        scored = pairs.withColumn("d2", expr(QVEC, SVEC)).drop(QVEC, SVEC)
        out = scored if out is None else out.unionByName(scored)
    return out


def with_similarity(df: DataFrame) -> DataFrame:
    return df.withColumn("distance", F.sqrt(F.col("d2").cast("double"))).withColumn(
        "similarity", similarity_from_squared(F.col("d2"))
    )


def distance_counts(pairs: DataFrame, group: Sequence[str] = ("query_id",), bucket: Column | None = None) -> DataFrame:
    """Samples per query and distance bucket (the exact distance by default)."""
    b = F.col("d2") if bucket is None else bucket
    return pairs.groupBy(*group, b.alias("bucket")).agg(F.count(F.lit(1)).alias("samples"))


def counted_distances(samples: DataFrame, queries: DataFrame, distance: BlockDistance) -> DataFrame:
    """`distance_counts` of all samples for each query, without a row for each pair."""
    return counts_in_parts(samples, queries, distance, "query_id").groupBy("query_id", F.col("d2").alias("bucket")).agg(F.sum("samples").alias("samples"))


def cut_points(counts: DataFrame, k: int, group: Sequence[str] = ("query_id",)) -> DataFrame:
    """The bucket holding each query's K-th nearest counted sample (null with fewer than K).

    Works on the distance counts, which hold at most one row per distinct
    distance of a query, so the window here is small.
    """
    w = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("samples").over(w))
    return cum.groupBy(*group).agg(F.min(F.when(F.col("_cum") >= k, F.col("bucket"))).alias("cut"))


def nearest(
    samples: DataFrame,
    queries: DataFrame,
    distance: DistanceFn,
    k: int,
    *,
    sample_key: Sequence[str],
    tie_break: Sequence[str],
    group: Sequence[str] = ("query_id",),
    bucket: Callable[[Column], Column] | None = None,
    exclude: Exclude | None = None,
    broadcast_queries: int = DEFAULT_BROADCAST_QUERIES,
) -> DataFrame:
    """The first `k` samples of every query by similarity, then `tie_break` ascending.

    Returns the query and sample columns plus `d2`, `distance`, `similarity`
    and `rank` (1-based).  A query with fewer than `k` samples keeps them all.
    `bucket` maps a squared distance to a coarser ordered value for the
    counting pass; it is needed when distances are real numbers.  A `BlockDistance`
    is measured in blocks, any other distance pair by pair.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = similarity_from_squared(F.col("d2")).desc()
    w = Window.partitionBy(*group).orderBy(order, *[F.col(c) for c in tie_break])
    if isinstance(distance, BlockDistance):
        near = nearest_in_parts(samples, queries, distance, k, tie_break, exclude)
        return with_similarity(near.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k))
    exclude = exclude and exclude(F.col, F.col)
    bucket_of = bucket or (lambda c: c)
    plan = pair_plan(queries, broadcast_queries)
    samples = spread(samples, sample_key)
    some = samples.filter(F.pmod(F.xxhash64(*sample_key), F.lit(BOUND_SHARE)) == 0)
    pairs = scored_pairs(
        some, queries, distance, sample_key=sample_key, exclude=exclude, plan=plan, spread_samples=False
    )
    cuts = cut_points(distance_counts(pairs, group, bucket_of(F.col("d2"))), k, group)
    # Full pass: attach each query's cut to the query row before pairing, so the
    # filter runs inside the pair loop and only the rows near the top move on.
    # The query side with its cuts is small (it is broadcast or blocked like the
    # queries); checkpointing it keeps the first pass from running again.
    checkpoint_dir(queries.sparkSession)
    q_cut = queries.join(cuts, list(group), "left").checkpoint(eager=True)
    scored = scored_pairs(
        samples, q_cut, distance, sample_key=sample_key, exclude=exclude, plan=plan, spread_samples=False
    )
    # Exploding the one-element array keeps the optimizer from pushing the cut
    # filter into the join condition, where the distance would be generated a
    # second time per pair and the loop would outgrow the JIT compiler's limit.
    # Different squared distances can have the same similarity, which the next bucket may hold.
    near = scored.withColumn("d2", F.explode(F.array("d2"))).filter(
        F.col("cut").isNull() | (bucket_of(F.col("d2")) <= F.col("cut") + 1)
    )
    ranked = near.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).drop("cut")
    return with_similarity(ranked)


def nearest_of_each(samples: DataFrame, queries: DataFrame, distance: BlockDistance, *, apart: str, tie_break: Sequence[str]) -> DataFrame:
    """The nearest sample of each query among those of every value of the column `apart`, ties to the lowest `tie_break`."""
    near = nearest_in_parts(samples, queries, distance, 1, tie_break, apart=apart)
    row = F.struct(*[c for c in near.columns if c not in ("query_id", apart)])
    best = near.groupBy("query_id", apart).agg(F.min_by(row, F.struct("d2", *tie_break)).alias("_best"))
    return with_similarity(best.select("query_id", apart, "_best.*"))
