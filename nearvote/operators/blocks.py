"""Exact searches over blocks of packed vectors, measured as matrix products.

Samples are cut into blocks, and so are queries.  A task takes one part of the samples and one
block of queries and measures every pair of them, but pairs never leave it: it hands on each
query's `k` nearest samples, or how many samples lie at each distance.  What is shuffled so
grows with the rows and not with the pairs.

The functions that run in tasks are built inside others, so that workers get them by value.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from nearvote.functions.vectors import BlockDistance, product_sides
from nearvote.session import checkpoint_dir

QVEC = "_qvec"
SVEC = "_svec"
QUERIES_PER_BLOCK = 4096
#: Fewer where a task keeps the counts by distance of each query.
COUNTED_PER_BLOCK = 2048
#: A task that counts reads stored samples one block after another, so it can have many parts of them.
COUNTED_PER_TASK = 20_000_000
#: A part of the samples is sorted by one task, which holds it as packed vectors.
SAMPLES_PER_PART = 500_000
SAMPLES_PER_BLOCK = 10_000
#: Smaller parts aren't worth a task.
LEAST_PER_PART = 2_000
#: So many samples are measured at once.
TILE = 1024
#: So many queries are measured at once, as the distances should stay in the processor's cache.
BAND = 512


def _stored(rows: DataFrame) -> DataFrame:
    """Each partition's rows in blocks, one binary value each, stored for repeated reading.

    Rows get `_n`, their place in the partition.  They are dealt out to the blocks in turn, so
    each block has some from everywhere in the order.
    """
    size = SAMPLES_PER_BLOCK

    def to_blocks(batches: Iterator) -> Iterator:
        import uuid

        import numpy as np
        import pyarrow as pa

        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        rows = rows.append_column("_n", pa.array(np.arange(len(rows))))
        blocks = -(-len(rows) // size)
        for first in range(blocks):
            b = rows.take(pa.array(np.arange(first, len(rows), blocks)))
            b = b.replace_schema_metadata({"block": uuid.uuid4().hex})  # tells blocks of equal rows apart
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, b.schema, options=pa.ipc.IpcWriteOptions(use_threads=False)) as stream:
                stream.write_table(b)
            yield pa.record_batch({"block": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    checkpoint_dir(rows.sparkSession)
    return rows.mapInArrow(to_blocks, "block binary").checkpoint()


def _pairs_of_blocks(samples: DataFrame, queries: DataFrame, distance: BlockDistance, order: Sequence[str], per_block: int, per_task: int | None = None) -> DataFrame:
    """Blocks of samples beside blocks of queries.  A task has one part of the samples, in `order`.

    With `per_task`, it has several parts, up to about so many samples, if there are tasks enough.
    """
    tasks = 2 * samples.sparkSession.sparkContext.defaultParallelism
    n_samples, n_queries = samples.count(), queries.count()
    q_parts = max(1, math.ceil(n_queries / per_block))
    s_parts = max(min(math.ceil(tasks / q_parts), n_samples // LEAST_PER_PART), math.ceil(n_samples / SAMPLES_PER_PART), 1)
    s = samples.withColumn(SVEC, distance.stored(SVEC)).repartition(s_parts, *order).sortWithinPartitions(*order)
    q = queries.withColumn(QVEC, distance.stored(QVEC)).repartition(q_parts)
    stored = _stored(s)
    if per_task:
        stored = stored.coalesce(max(math.ceil(tasks / q_parts), math.ceil(n_samples / per_task)))
    # Samples are on the left: Spark goes through them once and keeps the block of queries.
    return stored.withColumnRenamed("block", "samples").crossJoin(_stored(q).withColumnRenamed("block", "queries").hint("shuffle_replicate_nl"))


def _reader(apart: str | None):
    """Reads pairs of blocks, the samples of each value of the column `apart` by themselves.

    What belongs to a block of queries is worked out once.
    """

    def read(batches, matrix, start):
        import pyarrow as pa

        def opened(block):
            return pa.ipc.open_stream(block, options=pa.ipc.IpcReadOptions(use_threads=False)).read_all().combine_chunks()

        known, last, rows, vectors = {}, None, None, None
        for b in batches:
            for samples, queries in zip(b["samples"], b["queries"]):
                key = queries.as_py()
                if key not in known:
                    asked = opened(key)
                    known[key] = start(asked, matrix(asked["_qvec"].combine_chunks()))
                content = samples.as_py()
                if content != last:
                    last, rows = content, opened(content)
                    vectors = matrix(rows["_svec"].combine_chunks())
                    rows = rows.drop_columns(["_svec"])
                    groups = rows[apart].to_numpy() if apart else None
                if not apart:
                    yield known[key], None, rows, vectors
                    continue
                for group in set(groups):
                    among = groups == group
                    yield known[key], group, rows.filter(pa.array(among)), vectors[among]

    return read


def _search(k: int, distance: BlockDistance, exclude, apart: str | None, tile: int, names: list[str], counted: bool = False):
    read, (matrix, _, shadows, exact), (left, right), band = _reader(apart), distance.functions(), product_sides(), BAND

    def start(asked, vectors):
        groups = [(rows, places, left(places(vectors[rows]))) for rows, places in shadows(vectors) if len(rows)]
        return {"asked": asked.drop_columns(["_qvec", "_n"]), "vectors": vectors, "groups": groups}

    def near_enough(state, rows, vectors, q, s):
        """Those of the pairs that count and aren't beyond the query's cut, with their distances."""
        d2 = exact(state["vectors"], vectors, q, s)
        kept = ~(d2 > state["cut"][q])
        q, s, d2 = q[kept], s[kept], d2[kept]
        if exclude is not None and len(q):
            kept = ~exclude(lambda name: rows[name].to_numpy()[s], lambda name: state["asked"][name].to_numpy()[q])
            q, s, d2 = q[kept], s[kept], d2[kept]
        return q, s, d2

    def add(state, rows, vectors):
        """Note the samples that may be among the best ones."""
        import numpy as np
        import pyarrow as pa

        pairs = []
        for asked, places, matrix in state["groups"]:
            others = right(places(vectors))
            far = np.empty((band, len(vectors)), others.dtype)
            for at in range(0, len(asked), band):
                some = asked[at:at + band]
                here = np.matmul(matrix[at:at + band], others, out=far[:len(some)])
                q, s = np.divmod(np.flatnonzero(~(here > state["cut"][some, None].astype(far.dtype))), len(vectors))
                # A query that few samples count for has no cut, so its pairs mustn't pile up.
                pairs.append(near_enough(state, rows, vectors, some[q], s))
        q, s, d2 = (np.concatenate(side) for side in zip(*pairs))
        if len(q):
            found = pa.table({"samples": np.ones(len(q), np.int64)}) if counted else rows.take(pa.array(s))
            state["found"].append(found.append_column("d2", pa.array(d2)).append_column("_q", pa.array(q)))
            state["new"] += len(q)

    def add_up(state):
        """Keep the number of samples at each distance, up to that of the last of the `k` nearest."""
        import numpy as np
        import pyarrow as pa

        found = pa.concat_tables(state["found"])
        q, d2, n = (found[name].to_numpy() for name in ("_q", "d2", "samples"))
        order = np.lexsort((d2, q))
        q, d2, n = q[order], d2[order], n[order]
        first = np.flatnonzero((np.diff(q, prepend=-1) != 0) | (np.diff(d2, prepend=-1) != 0))
        q, d2, n = q[first], d2[first], np.add.reduceat(n, first)
        nearer = np.cumsum(n) - n
        nearer -= nearer[np.searchsorted(q, q)]
        kept = nearer < k
        state["found"], state["new"] = [pa.table({"samples": n[kept], "d2": d2[kept], "_q": q[kept]})], 0
        last = kept & (nearer + n >= k)
        state["cut"][q[last]] = d2[last]

    def choose(state):
        """Keep the best samples among those noted; at equal similarity the earlier ones in the order."""
        import numpy as np
        import pyarrow as pa

        found = pa.concat_tables(state["found"]).combine_chunks()
        q, d2 = found["_q"].to_numpy(), found["d2"].to_numpy()
        far = -1 / (1 + np.sqrt(d2.astype(np.float64)))
        far[np.isnan(far)] = -np.inf  # Spark also takes NaN for the highest number
        order = np.lexsort((found["_n"].to_numpy(), far, q))
        q = q[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        state["found"], state["new"] = [found.take(pa.array(order[place < k]))], 0
        last = place == k - 1
        root = np.sqrt(d2[order[last]].astype(np.float64))
        cut = (root + 1e-15 * (1 + root)) ** 2 * (1 + 1e-15)  # slightly longer distances can have the same similarity
        state["cut"][q[last]] = np.where(np.isnan(cut), -np.inf, cut)

    def search(batches: Iterator) -> Iterator:
        import numpy as np

        states, settle = {}, add_up if counted else choose
        with np.errstate(all="ignore"):  # vectors may hold infinite numbers
            for block, group, rows, vectors in read(batches, matrix, start):
                if (id(block), group) not in states:
                    # No distance is beyond a cut of NaN, which a query has until it has k samples.
                    states[id(block), group] = {**block, "cut": np.full(len(block["asked"]), np.nan), "found": [], "new": 0, "seen": 0}
                state, at = states[id(block), group], 0
                while at < len(rows):  # few at first, as all of them are near until there are k
                    n = min(tile, max(64, state["seen"]))
                    add(state, rows.slice(at, n), vectors[at:at + n])
                    state["seen"] += n
                    at += n
                    if state["new"] > k * len(state["asked"]) // 2:
                        settle(state)
            for state in states.values():
                if state["found"]:
                    settle(state)
                    out = state["found"][0]
                    asked = state["asked"].take(out["_q"])
                    for name in asked.column_names:
                        out = out.append_column(name, asked[name])
                    yield from out.select(names).combine_chunks().to_batches(max_chunksize=10_000)

    return search


def nearest_in_parts(
    samples: DataFrame, queries: DataFrame, distance: BlockDistance, k: int, tie_break: Sequence[str],
    exclude: Callable | None = None, apart: str | None = None,
) -> DataFrame:
    """The `k` nearest samples of each query row within each part of the samples, with `d2`; at least the `k` nearest of all.

    Equal similarity goes to the lower `tie_break`.  `exclude(sample, query)` tells which pairs
    don't count: both are functions that give a column's values, by name, as numpy arrays.
    With `apart`, a column of the samples, each of its values has its own `k` nearest.
    """
    fields = [f for f in queries.schema if f.name != QVEC] + [f for f in samples.schema if f.name != SVEC]
    schema = T.StructType([*fields, T.StructField("d2", distance.result)])
    return _pairs_of_blocks(samples, queries, distance, tie_break, QUERIES_PER_BLOCK).mapInArrow(_search(k, distance, exclude, apart, TILE, schema.names), schema)


def nearest_counts_in_parts(samples: DataFrame, queries: DataFrame, distance: BlockDistance, k: int) -> DataFrame:
    """How many samples lie at each squared distance `d2` of a query, up to that of its `k`-th nearest in each part of the samples.

    Distances must be whole numbers.  A distance has a row for each part, whose `samples` add up
    to all there are, up to the distance of the `k`-th nearest of all.
    """
    schema = T.StructType([queries.schema["query_id"], T.StructField("d2", distance.result), T.StructField("samples", T.LongType())])
    pairs = _pairs_of_blocks(samples.select("line_id", SVEC), queries.select("query_id", QVEC), distance, ["line_id"], QUERIES_PER_BLOCK)
    return pairs.mapInArrow(_search(k, distance, None, None, TILE, schema.names, counted=True), schema)


def _count(distance: BlockDistance, query_key: str, sample_key: str | None):
    read, (matrix, measure, _, _) = _reader(None), distance.functions()

    def coded(column):
        """A column's values, null last, and for each row the place of its own."""
        import numpy as np

        names = column.combine_chunks().dictionary_encode()
        return [*names.dictionary.to_pylist(), None], names.indices.fill_null(len(names.dictionary)).to_numpy(zero_copy_only=False).astype(np.int64)

    def start(asked, vectors):
        names, code = coded(asked[query_key])
        return {"names": names, "type": asked[query_key].type, "code": code, "vectors": vectors, "counts": {}}

    def add(state, groups, group, vectors):
        """Count the samples, which are in order of their group."""
        import numpy as np

        counts, width = state["counts"], len(state["names"])
        for asked, others, distances in measure(state["vectors"], vectors):
            first = np.flatnonzero(np.diff(group[others], prepend=-1))
            runs = [(groups[group[others[a]]], a, z) for a, z in zip(first, [*first[1:], len(others)])]
            for name, d2 in zip(state["code"][asked], distances):
                for key, a, z in runs:
                    found = np.bincount(d2[a:z])
                    total = counts.get(key)
                    if total is None or total.shape[1] < len(found):
                        wider = np.zeros((width, len(found)), np.int64)
                        if total is not None:
                            wider[:, :total.shape[1]] = total
                        total = counts[key] = wider
                    total[name, :len(found)] += found

    def count(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        states = {}
        for state, _, rows, vectors in read(batches, matrix, start):
            states[id(state)] = state
            groups, group = [None], np.zeros(len(rows), np.int64)
            if sample_key is not None:
                groups, group = coded(rows[sample_key])
                order = np.argsort(group, kind="stable")
                group, vectors = group[order], vectors[order]
            add(state, groups, group, vectors)
        for state in states.values():
            names = pa.array(state["names"], state["type"])
            for group, counts in state["counts"].items():
                q, d2 = np.nonzero(counts)
                out = {query_key: names.take(pa.array(q)), "d2": d2, "samples": counts[q, d2]}
                if sample_key is not None:
                    out[sample_key] = pa.array([group], pa.string()).take(pa.array(np.zeros(len(q), np.int64)))
                yield from pa.table(out).to_batches(max_chunksize=10_000)

    return count


def counts_in_parts(samples: DataFrame, queries: DataFrame, distance: BlockDistance, query_key: str, sample_key: str | None = None) -> DataFrame:
    """How many pairs lie at each squared distance `d2`, for each value of a column of the queries.

    With `sample_key`, a text column of the samples, for each value of that too.  Distances
    must be whole numbers.  A value has several rows, one for each part, whose `samples` add up.
    """
    side = [query_key, QVEC], [*([sample_key] if sample_key else []), "line_id", SVEC]
    fields = [queries.schema[query_key], T.StructField("d2", T.LongType()), T.StructField("samples", T.LongType())]
    if sample_key:
        fields.append(T.StructField(sample_key, T.StringType()))
    pairs = _pairs_of_blocks(samples.select(*side[1]), queries.select(*side[0]), distance, ["line_id"], COUNTED_PER_BLOCK, COUNTED_PER_TASK)
    return pairs.mapInArrow(_count(distance, query_key, sample_key), T.StructType(fields))
