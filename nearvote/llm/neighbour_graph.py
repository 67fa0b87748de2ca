"""Approximate nearest neighbours by NN-descent and greedy search of the graph it builds.

Every vector starts with the nearest of those that random hyperplanes put beside it.  Then,
round after round, each vector introduces its neighbours, and those that name it as
theirs, to one another, and all keep the nearest they have met.  A query starts at its own
vector and a few others and follows the graph to ever nearer ones.  All distances are those
of the original vectors, so that near copies keep their order however close they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearvote.session import checkpoint_dir
from nearvote.sources.tables import table

NEIGHBOURS = 32
#: Random orders of the vectors, and how many that are side by side meet at the start.
ORDERS, LEAF = 4, 256
PLANES = 24
#: New neighbours that a vector takes from one meeting.
TAKEN = 8
MOST_ROUNDS = 7
#: Rounds end when fewer than this share of all neighbours are new.
SETTLED = 0.03
#: Vectors that a query keeps in view, where all start besides their own, and how many it follows at a time.
BEAM, ENTRIES, STEP = 320, 128, 80
#: Queries that search together; only their vectors are sent to the tasks.
QUERY_BLOCK = 20_000
CHUNK_ROWS = 50_000

GRAPH = "node bigint, packed binary, near array<bigint>, far array<double>, fresh int"


def _complete(batches: Iterator[pa.RecordBatch], least_rows: int = CHUNK_ROWS) -> Iterator[pa.Table]:
    """Tables in which all rows of a key are together; the first column is the key, and the input is sorted by it."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for b in batches:
        held.append(b)
        rows += b.num_rows
        if rows < least_rows:
            continue
        whole = pa.Table.from_batches(held)
        key = whole.column(0).to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if cut:
            yield whole.slice(0, cut)
            held, rows = whole.slice(cut).to_batches(), len(key) - cut
    if rows:
        yield pa.Table.from_batches(held)


def _matrix(packed: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in packed), kind).reshape(len(packed), -1)


def _squared(v: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Squared distances between all rows, most precise for those near `centre`."""
    v = v - centre.astype(float)
    size = (v * v).sum(1)
    return np.maximum(size[:, None] + size[None] - 2 * v @ v.T, 0)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """`vec_id` and `vector` (floats if they are stored so, else doubles) of the rows that have both, of the commonest length, finite and not all zero."""
    kind = "array<float>" if vectors.select(vector_col).dtypes[0][1] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast(kind).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.filter("vec_id is not null and size(vector) > 0").filter(finite & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.filter(F.size("vector") == (common.n if common else 0)).distinct()


def _packed(vectors: DataFrame, seed: int) -> DataFrame:
    """`node`, `packed` (the vector's bytes) and, for each random order, the vector's `codes`.

    A code has the bits of the vector's distances from random planes, the first bit of all
    planes before the second.  So it begins with the sides of the planes on which the vector
    lies, and its later bits also tell near copies apart that are on the same sides.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                v = b.column(1).flatten().to_numpy().reshape(b.num_rows, -1)
                planes = np.random.default_rng(seed).normal(size=(v.shape[1], ORDERS * PLANES))
                away = (v.astype(float) @ planes).astype(">f8").view(np.uint8)
                bits = np.unpackbits(away.reshape(-1, PLANES, 8), axis=2).swapaxes(1, 2)
                codes = np.packbits(bits.reshape(len(bits), -1), axis=1)
                each = pa.array([x.tobytes() for x in codes], pa.binary())
                ends = pa.array(np.arange(0, len(codes) + 1, ORDERS), pa.int32())
                yield pa.record_batch(
                    [b.column(0), pa.array([x.tobytes() for x in v], pa.binary()), pa.ListArray.from_arrays(ends, each)],
                    ["node", "packed", "codes"],
                )

    return vectors.select("node", "vector").mapInArrow(run, "node bigint, packed binary, codes array<binary>")


def _kind(vectors: DataFrame) -> str:
    """numpy's type of the components of `vector`."""
    return "<f4" if dict(vectors.dtypes)["vector"] == "array<float>" else "<f8"


def _nearest_in(ids: np.ndarray, v: np.ndarray, centre: np.ndarray, most: int, within: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector, the ids of up to `most` others nearer than `within`: flat ids, distances and their number."""
    d = _squared(v, centre)
    d[(ids[:, None] == ids[None]) | (d >= within[:, None])] = np.inf
    most = min(most, len(ids))
    top = np.argpartition(d, most - 1, axis=1)[:, :most]
    far = np.take_along_axis(d, top, 1)
    ok = np.isfinite(far)
    return ids[top][ok], far[ok], ok.sum(1)


def _keep_nearest(rows: DataFrame, most: int) -> DataFrame:
    """One row of GRAPH for each node, with the nearest of all neighbours that its rows list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _complete(batches):
            node = t["node"].to_numpy()
            owner = np.flatnonzero(t["packed"].is_valid().to_numpy())
            near, far = t["near"].combine_chunks(), t["far"].combine_chunks()
            length = near.value_lengths().to_numpy()
            who, other, d = np.repeat(node, length), near.flatten().to_numpy(), far.flatten().to_numpy()
            old = np.repeat(t["packed"].is_valid().to_numpy(), length)
            order = np.lexsort((~old, other, d, who))
            who, other, d, old = who[order], other[order], d[order], old[order]
            again = np.zeros(len(who), bool)
            seen = np.lexsort((~old, other, who))
            again[seen[1:]] = (who[seen[1:]] == who[seen[:-1]]) & (other[seen[1:]] == other[seen[:-1]])
            who, other, d, old = who[~again], other[~again], d[~again], old[~again]
            keep = np.arange(len(who)) - np.searchsorted(who, who) < most
            who, other, d, old = who[keep], other[keep], d[keep], old[keep]
            names = node[owner]
            fresh = np.bincount(np.searchsorted(names, who), ~old, len(names)).astype("<i4")
            n = np.searchsorted(who, names, side="right") - np.searchsorted(who, names)
            yield from pa.table(
                [names, t["packed"].take(pa.array(owner)), _lists(other, n), _lists(d, n), fresh],
                ["node", "packed", "near", "far", "fresh"],
            ).combine_chunks().to_batches()

    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(run, GRAPH)


def _met(node: np.ndarray, found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
    ids, far, n = found
    some = n > 0
    return pa.record_batch([pa.array(node[some]), _lists(ids, n[some]), _lists(far, n[some])], ["node", "near", "far"])


MET = "node bigint, near array<bigint>, far array<double>"


def build_graph(vectors: DataFrame, *, neighbours: int = NEIGHBOURS, seed: int = 7) -> DataFrame:
    """The neighbour graph of `vectors` (node, vector), as rows of GRAPH."""
    checkpoint_dir(vectors.sparkSession)
    kind = _kind(vectors)
    nodes = _packed(vectors, seed).checkpoint()

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, LEAF):
                part = b.slice(at, LEAF)
                ids = part.column(0).to_numpy()
                v = _matrix(part.column(1), kind)
                yield _met(ids, _nearest_in(ids, v, v[len(v) // 2], neighbours, np.full(len(ids), np.inf)))

    def introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in _complete(batches):
            host, ids, radius = (t[c].to_numpy() for c in ("host", "node", "radius"))
            v = _matrix(t["packed"], kind)
            edges = np.append(np.flatnonzero(np.diff(host, prepend=host[0] - 1)), len(host)).tolist()
            home = np.flatnonzero(host == ids)  # each host is among its guests
            met = [_nearest_in(ids[a:b], v[a:b], v[h], TAKEN, radius[a:b]) for a, b, h in zip(edges, edges[1:], home)]
            yield _met(ids, tuple(np.concatenate(x) for x in zip(*met)))

    empty = nodes.select("node", "packed", F.expr("cast(array() as array<bigint>)").alias("near"), F.expr("cast(array() as array<double>)").alias("far"))
    order = nodes.select("node", "packed", F.posexplode("codes").alias("order", "code"))
    first = order.repartitionByRange("order", "code", "node").sortWithinPartitions("order", "code", "node").mapInArrow(leaves, MET)
    graph = _keep_nearest(empty.unionByName(first, allowMissingColumns=True), neighbours).checkpoint()
    for _ in range(MOST_ROUNDS):
        named = graph.select(F.col("node").alias("host"), F.explode("near").alias("node"))
        turn = Window.partitionBy("node").orderBy(F.xxhash64("host", "node"), "host")
        naming = named.withColumn("turn", F.row_number().over(turn)).filter(F.col("turn") <= neighbours)
        itself = graph.select(F.col("node").alias("host"), "node")
        pairs = named.union(naming.select(F.col("node").alias("host"), F.col("host").alias("node"))).union(itself).distinct()
        radius = F.when(F.size("far") < neighbours, F.lit(float("inf"))).otherwise(F.array_max("far"))
        guests = pairs.join(graph.select("node", "packed", radius.alias("radius")), "node").select("host", "node", "packed", "radius")
        met = guests.repartition("host").sortWithinPartitions("host").mapInArrow(introduce, MET)
        graph = _keep_nearest(graph.drop("fresh").unionByName(met, allowMissingColumns=True), neighbours).checkpoint()
        total = graph.agg(F.sum("fresh").alias("fresh"), F.sum(F.size("near")).alias("all")).first()
        if not total["all"] or total.fresh < SETTLED * total["all"]:
            break
    return graph


def _distances(rows: DataFrame, queries: np.ndarray) -> DataFrame:
    """`query` (place in the block), `node` and `far` for rows with `query`, `node` and `packed`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                away = _matrix(b.column(2), queries.dtype.str).astype(float) - queries[b.column(0).to_numpy()]
                yield pa.record_batch([b.column(0), b.column(1), pa.array((away * away).sum(1))], ["query", "node", "far"])

    return rows.select("query", "node", "packed").mapInArrow(run, "query int, node bigint, far double")


def search(graph: DataFrame, queries: np.ndarray, own: np.ndarray, *, beam: int = BEAM) -> DataFrame:
    """For each row of `queries`, the nodes that it has in view after following the graph: `query`, `node`, `far`.

    `own` has the node of each query.  The search starts there too, as groups far from all
    others have no links to them.
    """
    spark = graph.sparkSession
    vectors = graph.select("node", "packed")
    links = graph.select("node", F.explode("near").alias("next"))
    turn = Window.partitionBy("next").orderBy(F.xxhash64("node", "next"), "node")
    back = links.withColumn("turn", F.row_number().over(turn)).filter(F.col("turn") <= NEIGHBOURS)
    links = links.union(back.select(F.col("next").alias("node"), F.col("node").alias("next"))).distinct()
    links = links.groupBy("node").agg(F.collect_list("next").alias("next")).checkpoint()  # twice NEIGHBOURS at most
    in_view = Window.partitionBy("query").orderBy("far", "node")

    def nearest(rows: DataFrame) -> DataFrame:
        """The beam of each query; of those in it that it hasn't followed, the next to follow have `go`."""
        rows = rows.groupBy("query", "node").agg(F.min("far").alias("far"), F.max("done").alias("done"))
        rows = rows.withColumn("rank", F.row_number().over(in_view)).filter(F.col("rank") <= beam).drop("rank")
        new = Window.partitionBy("query", "done").orderBy("far", "node")
        return rows.withColumn("go", ~F.col("done") & (F.row_number().over(new) <= STEP)).checkpoint()

    entries = vectors.orderBy(F.xxhash64("node"), "node").limit(ENTRIES)
    starts = entries.withColumn("query", F.explode(F.sequence(F.lit(0), F.lit(len(queries) - 1))))
    at_home = pa.table({"query": pa.array(np.arange(len(own)), pa.int32()), "node": own})
    starts = starts.unionByName(spark.createDataFrame(at_home).join(vectors, "node"))
    view = nearest(_distances(starts, queries).withColumn("done", F.lit(False)))
    while not view.filter("go").isEmpty():
        met = view.filter("go").join(links, "node").select("query", F.explode("next").alias("node")).distinct()
        known = view.select("query", "node", "far", (F.col("done") | F.col("go")).alias("done"))
        view = nearest(known.union(_distances(met.join(vectors, "node"), queries).withColumn("done", F.lit(False))))
    return view.select("query", "node", "far")


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, *, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """`query_id`, `rank` from 1, `vec_id` and `score` (Euclidean distance) of the `k` nearest vectors found.

    `queries` holds the ids (`id_col`) of the vectors to search for; a vector isn't its own
    neighbour.  Equal distances go to the smaller id.  Vectors that are null, zero, of an
    uncommon length or hold null or non-finite components take no part.  Equal vectors are one
    node of the graph, which stands for the smallest of their ids.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = usable_vectors(vectors, id_col, vector_col).checkpoint()
    same = Window.partitionBy("vector").orderBy("vec_id")
    members = rows.withColumn("place", F.row_number().over(same)).filter(F.col("place") <= k + 1)
    nodes = members.groupBy("vector").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("members")).checkpoint()
    graph = build_graph(nodes)
    wanted = rows.join(queries.select(F.col(id_col).cast("bigint").alias("vec_id")).distinct(), "vec_id")
    wanted = wanted.join(nodes.select("vector", "node"), "vector").checkpoint()
    blocks = math.ceil(wanted.count() / QUERY_BLOCK)
    found = None
    for block in range(blocks):
        own = wanted.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        if not own.num_rows:
            continue
        ids = own["vec_id"].to_numpy()
        v = own["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        part = _ranked(search(graph, v, own["node"].to_numpy()).join(nodes, "node"), ids, v, k)
        found = part if found is None else found.union(part)
    return spark.createDataFrame([], RESULT) if found is None else found


RESULT = "query_id bigint, rank int, vec_id bigint, score double"


def _ranked(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The nearest `k` of the members in view, by distances between the original vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                q = b.column(0).to_numpy()
                away = b.column(1).flatten().to_numpy().reshape(len(q), -1).astype(float) - queries[q]
                yield pa.record_batch([pa.array(ids[q]), b.column(2), pa.array(np.sqrt((away * away).sum(1)))], ["query_id", "members", "score"])

    measured = rows.select("query", "vector", "members").mapInArrow(run, "query_id bigint, members array<bigint>, score double")
    each = measured.select("query_id", F.explode("members").alias("vec_id"), "score").filter("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return each.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 nearest embeddings of every embedding whose id is divisible by 100."""
    vectors = table(spark, tables, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"), 10)
