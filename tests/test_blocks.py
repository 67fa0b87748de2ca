"""Searches in blocks give what measuring and sorting every pair gives, without a row for each pair."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from helpers import query_lines, train_lines
from nearvote.functions.vectors import packer, product_sides, word_fields
from nearvote.operators import blocks
from nearvote.operators import neighbors as nb
from nearvote.plans import bitmap_profiles, embeddings, recognition
from nearvote.sources.bitmaps import query_vectors, training_samples

DIM = 70


@pytest.fixture
def digits(spark, monkeypatch):
    """Samples with many copies and some digits above 1, cut into several parts, blocks and tiles."""
    for name, size in (("QUERIES_PER_BLOCK", 3), ("COUNTED_PER_BLOCK", 3), ("SAMPLES_PER_PART", 250), ("SAMPLES_PER_BLOCK", 90), ("TILE", 64), ("BAND", 2)):
        monkeypatch.setattr(blocks, name, size)
    rng = random.Random(5)
    vectors = ["".join(rng.choices("01" if i % 5 else "0129", k=DIM)) for i in range(60)]
    train = [(f"{rng.randrange(4)}_{rng.randrange(90)}", rng.choice(vectors)) for _ in range(700)]
    asked = [(f"{i % 3}_q{i}", v) for i, v in enumerate(vectors[:8])]
    samples, queries = training_samples(train_lines(spark, train), DIM), query_vectors(query_lines(spark, asked), DIM)
    pairs = {q: [(sum((int(a) - int(b)) ** 2 for a, b in zip(v, w)), s, i + 1) for i, (s, w) in enumerate(train)] for q, v in asked}
    return samples.drop("bitmap"), queries.select("query_id", nb.QVEC), pairs


def test_nearest_among_copies(digits):
    samples, queries, pairs = digits
    for k in (1, 20, 900):
        found = recognition.neighbors(samples, queries, k, DIM).collect()
        for q, expected in pairs.items():
            got = sorted((r["rank"], r.d2, r.sample_id, r.line_id) for r in found if r.query_id == q)
            assert got == [(i + 1, *row) for i, row in enumerate(sorted(expected)[:k])]


def test_pairs_of_a_query_with_few_samples_do_not_pile_up(digits):
    samples, queries, pairs = digits
    most = blocks.TILE * blocks.BAND

    def late(sample, query):
        lines = sample("line_id")
        assert len(lines) <= most
        return lines > 3

    found = nb.nearest(
        samples, queries, recognition.squared_distance_cases(DIM), 20, sample_key=recognition.SAMPLE_KEY, tie_break=recognition.TIE_BREAK, exclude=late
    ).collect()
    got = sorted((r.query_id, r["rank"], r.d2, r.line_id) for r in found)
    assert got == sorted((q, i + 1, d2, line) for q, rows in pairs.items() for i, (d2, _, line) in enumerate(sorted(r for r in rows if r[2] <= 3)))


def test_nearest_of_each_label(digits):
    samples, queries, pairs = digits
    found = nb.nearest_of_each(samples, queries, recognition.squared_distance_cases(DIM), apart="label", tie_break=recognition.TIE_BREAK)
    got = {(r.query_id, r.label): (r.d2, r.sample_id, r.line_id) for r in found.collect()}
    assert got == {(q, x): min(row for row in rows if row[1][0] == x) for q, rows in pairs.items() for x in "0123"}


def test_counts_by_distance(digits):
    samples, queries, pairs = digits
    found = nb.counted_distances(samples, queries, recognition.squared_distance_cases(DIM)).collect()
    got = {(r.query_id, r.bucket): r.samples for r in found}
    distances = [(q, row[0]) for q, rows in pairs.items() for row in rows]
    assert got == {key: distances.count(key) for key in set(distances)}


def test_counts_end_with_the_distance_of_the_last_neighbour(digits):
    samples, queries, pairs = digits
    for k in (1, 20, 900):
        found = blocks.nearest_counts_in_parts(samples, queries, recognition.squared_distance_cases(DIM), k).collect()
        for q, rows in pairs.items():
            distances = sorted(row[0] for row in rows)
            last = distances[:k][-1]
            got = Counter()
            for r in found:
                if r.query_id == q and r.d2 <= last:
                    got[r.d2] += r.samples
            assert got == Counter(d for d in distances if d <= last)
        parts = -(-samples.count() // blocks.SAMPLES_PER_PART)
        assert max(Counter(r.query_id for r in found).values()) <= k * parts


def test_lower_bound_leaves_few_pairs_to_measure():
    """Long vectors around a few shapes: the bound is never too high and sets most pairs aside."""
    rng = np.random.default_rng(3)
    shapes = rng.integers(0, 2, (20, 400))
    digits = shapes[rng.integers(0, 20, 900)] ^ (rng.random((900, 400)) < 0.04)
    digits[::50, :9] = 7
    words = packer(400)(pd.Series(["".join(map(str, row)) for row in digits]))
    planes = words[word_fields(400)].to_numpy()
    stored = pa.array([row[:7] if binary else row for row, binary in zip(planes, words["binary"])], pa.list_(pa.int64()))
    matrix, _, shadows, exact = recognition.bitmap_distance.functions()
    vectors, (left, right) = matrix(stored), product_sides()
    q, s = vectors[:300], vectors[300:]
    i, j = np.divmod(np.arange(len(q) * len(s)), len(s))
    true = ((digits[:300, None] - digits[None, 300:]) ** 2).sum(axis=2)
    assert (exact(q, s, i, j) == true.ravel()).all()
    least = np.empty(true.shape)
    for rows, places in shadows(q):
        least[rows] = left(places(q[rows])) @ right(places(s))
    assert (least <= true).all()
    cut = np.sort(true, axis=1)[:, 19:20]
    assert (least <= cut).mean() < 0.1


def test_measured_parts_hold_each_pair_once():
    """0/1 vectors are measured several at a time, apart from those with other digits."""
    rng = np.random.default_rng(4)
    digits = rng.integers(0, 2, (83, 400))
    digits[0], digits[1], digits[::9, :30] = 0, 1, 9
    words = packer(400)(pd.Series(["".join(map(str, row)) for row in digits]))
    planes = words[word_fields(400)].to_numpy()
    stored = pa.array([row[:7] if binary else row for row, binary in zip(planes, words["binary"])], pa.list_(pa.int64()))
    matrix, measure, _, _ = recognition.bitmap_distance.functions()
    vectors = matrix(stored)
    got = {(i, j): d for rows, others, found in measure(vectors[:20], vectors[20:]) for i, d2 in zip(rows, found) for j, d in zip(others, d2, strict=True)}
    true = ((digits[:20, None] - digits[None, 20:]) ** 2).sum(axis=2)
    assert got == {(i, j): true[i, j] for i in range(20) for j in range(63)}


def test_counts_for_each_pair_of_labels(digits):
    samples, queries, pairs = digits
    asked = queries.withColumn("name", F.substring("query_id", 1, 1))
    found = blocks.counts_in_parts(samples, asked, recognition.squared_distance_cases(DIM), "name", "label")
    got = Counter()
    for r in found.collect():
        got[r["name"], r.label, r.d2] += r.samples
    assert got == Counter((q[0], s[0], d2) for q, rows in pairs.items() for d2, s, _ in rows)


def test_counts_are_added_up_before_they_are_shuffled(spark, digits, monkeypatch):
    samples, queries, pairs = digits
    monkeypatch.setattr(blocks, "SAMPLES_PER_PART", 20)
    found = blocks.counts_in_parts(samples, queries, recognition.squared_distance_cases(DIM), "query_id").collect()
    tasks_of_a_query = -(-2 * spark.sparkContext.defaultParallelism // 3)  # 8 queries make 3 blocks
    assert max(Counter((r.query_id, r.d2) for r in found).values()) <= tasks_of_a_query < 700 // 20
    assert sum(r.samples for r in found) == sum(map(len, pairs.values()))


SEARCHES = [
    recognition.classify_query_bitmaps,
    recognition.approx_accuracy_sampled,
    recognition.confusion_matrix,
    recognition.distance_histogram,
    recognition.exact_match_queries,
    recognition.holdout_accuracy,
    recognition.label_pair_similarity,
    recognition.misclassified_queries,
    recognition.nearest_neighbors_top_k,
    recognition.nearest_sample,
    recognition.predictions_by_k,
    recognition.tie_at_cut_queries,
    recognition.tied_vote_queries,
    recognition.vote_margin,
    recognition.vote_tally,
    recognition.approx_similarity_quantiles,
    bitmap_profiles.k_selection_cross_validation,
    bitmap_profiles.leave_one_out_accuracy,
    embeddings.binary_dense_agreement,
    embeddings.classify_embeddings_dense,
    embeddings.embeddings_holdout_accuracy,
    embeddings.embeddings_leave_one_out,
]


@pytest.mark.parametrize("search", SEARCHES, ids=lambda search: search.__name__)
def test_no_row_for_each_pair(spark, tiny, search):
    plan = search(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "_svec" not in plan
