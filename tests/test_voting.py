"""Neighbour selection and voting on hand-made vectors, including every tie rule."""

import pytest

from helpers import query_lines, train_lines
from nearvote.plans import recognition
from nearvote.sources.bitmaps import query_vectors, training_samples

# Distances of the recorded run's nearest samples, per label: the ones inside
# the top 20 and the next one outside it.
GOLDEN = {
    "6": [86, 87, 93, 93, 94, 100, 101, 101, 103, 104, 107, 108],
    "4": [73, 95, 98, 98, 102],
    "9": [101, 103, 106, 108],
    "0": [102],
}


def _golden_inputs(spark):
    rows = []
    for label, hs in GOLDEN.items():
        for n, h in enumerate(hs):
            rows.append((f"{label}_{n + 1}", "1" * h + "0" * (400 - h)))
    samples = training_samples(train_lines(spark, rows))
    queries = query_vectors(query_lines(spark, [("6_19", "0" * 400)]))
    return samples, queries


def test_golden_vote_k20(spark):
    samples, queries = _golden_inputs(spark)
    row = recognition.classify(samples, queries, 20).collect()[0]
    assert (row.prediction, row.votes) == ("6", 11)
    assert row.avg_similarity == pytest.approx(0.09223866279137738, abs=1e-12)
    votes = {r.label: (r.votes, r.avg_similarity) for r in
             recognition.voting.tally(recognition.neighbors(samples, queries, 20)).collect()}
    assert votes["4"][0] == 5 and votes["4"][1] == pytest.approx(0.09428353654518745, abs=1e-12)
    assert votes["9"][0] == 3 and votes["9"][1] == pytest.approx(0.08957452747393106, abs=1e-12)
    assert votes["0"][0] == 1 and votes["0"][1] == pytest.approx(0.09009410830061464, abs=1e-12)


def test_golden_vote_k1_picks_the_nearest(spark):
    samples, queries = _golden_inputs(spark)
    assert recognition.classify(samples, queries, 1).collect()[0].prediction == "4"


CASES = [
    ("majority beats an exact match", [("1_1", "0000"), ("2_1", "1000"), ("2_2", "0100"), ("3_1", "1111")], 3, "2"),
    ("equal votes: higher mean wins", [("1_1", "1000"), ("1_2", "0100"), ("2_1", "0000"), ("2_2", "1111")], 4, "2"),
    ("equal votes and mean: lowest label", [("7_1", "1000"), ("3_1", "0001")], 2, "3"),
    ("tie at the cut: 5_10 sorts first", [("5_2", "1000"), ("5_10", "0100"), ("8_1", "0010")], 1, "5"),
    ("fewer than K samples", [("9_1", "1111")], 20, "9"),
    ("digits above 1 are squared", [("1_1", "3000"), ("2_1", "1111")], 1, "2"),
    ("long input is truncated", [("1_1", "00001111"), ("2_1", "1000")], 1, "1"),
]


@pytest.mark.parametrize("name,rows,k,expected", CASES, ids=[c[0] for c in CASES])
def test_tie_rules(spark, name, rows, k, expected):
    samples = training_samples(train_lines(spark, rows), dim=4)
    queries = query_vectors(query_lines(spark, [("q_1", "0000")]), dim=4)
    assert recognition.classify(samples, queries, k, dim=4).collect()[0].prediction == expected


def test_tie_at_cut_keeps_lowest_sample_id(spark):
    rows = [("5_2", "1000"), ("5_10", "0100"), ("8_1", "0010")]
    samples = training_samples(train_lines(spark, rows), dim=4)
    queries = query_vectors(query_lines(spark, [("q_1", "0000")]), dim=4)
    near = recognition.neighbors(samples, queries, 1, dim=4).collect()
    assert [r.sample_id for r in near] == ["5_10"]


def test_unusable_lines_are_skipped(spark):
    # short, non-digit and empty lines are not samples
    rows = [("1_1", "010"), ("2_1", "01x1"), ("3_1", ""), ("4_1", "0110")]
    samples = training_samples(train_lines(spark, rows), dim=4)
    assert [r.sample_id for r in samples.collect()] == ["4_1"]


def test_latest_written_version_wins_and_invalid_current_is_skipped(spark):
    q = query_lines(spark, [("a_1", "1111", 0), ("a_1", "0000", 10), ("b_1", "0000", 0), ("b_1", "01", 10)])
    got = {r.query_id: r.bitmap for r in query_vectors(q, dim=4).collect()}
    assert got == {"a_1": "0000"}


def test_no_samples_gives_no_predictions(spark):
    samples = training_samples(train_lines(spark, [("1_1", "01")]), dim=4)
    queries = query_vectors(query_lines(spark, [("q_1", "0000")]), dim=4)
    assert recognition.classify(samples, queries, 3, dim=4).count() == 0


def test_k_must_be_positive(spark):
    samples = training_samples(train_lines(spark, [("1_1", "0000")]), dim=4)
    queries = query_vectors(query_lines(spark, [("q_1", "0000")]), dim=4)
    with pytest.raises(ValueError):
        recognition.neighbors(samples, queries, 0, dim=4)
