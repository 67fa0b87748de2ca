"""Cases that decide between equal or nearly equal rows."""

import math

from pyspark.sql import functions as F

from nearvote.operators.neighbors import nearest
from nearvote.plans.words import lines_of


def test_equal_similarity_goes_to_the_lower_key(spark):
    near = 2.0
    far = math.nextafter(near, 3)
    assert 1 / (1 + math.sqrt(near)) == 1 / (1 + math.sqrt(far))
    samples = spark.createDataFrame([(9, near), (1, far), (5, 7.0)], "sample bigint, _svec double")
    queries = spark.createDataFrame([(0, 0.0)], "query_id bigint, _qvec double")
    got = nearest(samples, queries, lambda q, s: F.col(s) - F.col(q), 1, sample_key=["sample"], tie_break=["sample"])
    assert [r["sample"] for r in got.collect()] == [1]


def test_top_k_with_ties_against_sorting(spark):
    rows = [(i, float((i * 37) % 50)) for i in range(400)]
    samples = spark.createDataFrame(rows, "sample bigint, _svec double")
    queries = spark.createDataFrame([(0, 0.0), (1, -3.0)], "query_id bigint, _qvec double")
    for k in (1, 7, 60, 500):
        got = nearest(samples, queries, lambda q, s: F.col(s) - F.col(q), k, sample_key=["sample"], tie_break=["sample"])
        for q in (0, 1):
            found = [r["sample"] for r in got.filter(F.col("query_id") == q).orderBy("rank").collect()]
            assert found == [i for i, _ in sorted(rows, key=lambda r: (r[1], r[0]))][:k]


def test_last_line_of_another_line_break_is_kept(spark):
    texts = ["a\n\u0085", "a\n\u2028", "a\r\n", "a\r\n\r", "a"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(lines_of("text")).collect()]
    assert got == [["a", "\u0085"], ["a", "\u2028"], ["a"], ["a", ""], ["a"]]
