"""Neighbours found through the graph against distances to all vectors."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nearvote.llm.neighbour_graph import nearest_vectors


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(3000, 12)).astype("f4")
    v[40:70] = v[5]  # equal vectors
    rows = [(i, x.tolist(), "x") for i, x in enumerate(v)]
    odd = [(9000, None), (9100, [0.0] * 12), (9200, [float("nan")] * 12), (9300, [None] * 12), (9400, [1.0] * 3), (9500, []), (None, v[0].tolist())]
    df = spark.createDataFrame(rows + rows[:2] + [(*o, "x") for o in odd], "vec_id bigint, embedding array<float>, node string")
    got = nearest_vectors(df, df.filter("vec_id % 100 = 0 or vec_id in (5, 50)"), 10).toPandas()
    asked = [*range(0, 3000, 100), 5, 50]
    assert sorted(got.query_id.unique()) == sorted(asked)
    right = 0
    for q, found in got.sort_values("rank").groupby("query_id"):
        d = np.sqrt(((v.astype(float) - v[q].astype(float)) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(3000), d)) if i != q][:10]
        assert found["rank"].tolist() == list(range(1, 11))
        assert found.score.tolist() == pytest.approx(d[found.vec_id].tolist(), abs=1e-12)
        assert list(zip(found.score, found.vec_id)) == sorted(zip(found.score, found.vec_id))
        right += len(set(best) & set(found.vec_id))
        if q in (5, 50):
            assert found.vec_id.tolist() == best
    assert right >= 9.5 * len(asked)


def recall(spark, v, asked):
    """The share of the 10 nearest of each row in `asked` that is found."""
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(len(v)), "embedding": list(v)}))
    got = nearest_vectors(df, df.filter(F.col("vec_id").isin(asked)), 10).toPandas()
    right = 0
    for q, found in got.groupby("query_id"):
        d = ((v.astype(float) - v[q].astype(float)) ** 2).sum(1)
        d[q] = np.inf
        right += len(set(np.argsort(d)[:10]) & set(found.vec_id))
    return right / len(asked) / 10


def test_separated_groups(spark):
    rng = np.random.default_rng(5)
    v = (np.repeat(rng.normal(size=(300, 16)) * 100, 40, axis=0) + rng.normal(size=(12_000, 16))).astype("f4")
    assert recall(spark, v, list(range(0, 12_000, 200))) >= 0.98


@pytest.mark.parametrize("apart", [1e-3, 1e-5])
def test_many_near_copies(spark, apart):
    rng = np.random.default_rng(6)
    near = rng.normal(size=64) + apart * rng.normal(size=(3000, 64))
    v = np.concatenate([near, rng.normal(size=(1000, 64))]).astype("f4")
    assert recall(spark, v, list(range(0, 3000, 100))) >= 0.95


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(100, [1.0, 0.0]), (3, [0.0, 1.0]), (2, [0.0, 1.0])], "vec_id bigint, embedding array<float>")
    got = nearest_vectors(df, df.filter("vec_id = 100"), 10).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(100, 1, 2), (100, 2, 3)]
    assert nearest_vectors(df.limit(0), df, 10).count() == 0
