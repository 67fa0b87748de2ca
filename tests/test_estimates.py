"""Estimating queries against exact answers, and the bitmap store merge."""

import pytest
from pyspark.sql import functions as F

from nearvote.plans import recognition, words


def test_distinct_word_estimates_within_two_percent(spark, small):
    got = {r.source: r.distinct_words for r in words.approx_distinct_words(spark, small).collect()}
    exact_text = words.word_count(spark, small).count()
    exact_docs = words.word_count_documents(spark, small).count()
    assert got["text_lines"] == pytest.approx(exact_text, rel=0.02)
    assert got["documents"] == pytest.approx(exact_docs, rel=0.02)


def test_frequent_words_bounds(spark, small):
    exact = words.word_count_documents(spark, small)
    n = exact.agg(F.sum("count")).collect()[0][0]
    counts = {r.word: r["count"] for r in exact.collect()}
    got = {r.word: r.est_count for r in words.approx_top_words(spark, small).collect()}
    assert all(c < 0.0005 * n or w in got for w, c in counts.items() if c >= 0.001 * n)
    assert all(counts[w] >= 0.0005 * n for w in got)
    assert all(abs(got[w] - counts[w]) <= 0.0001 * n for w in got)


def test_similarity_quantiles_are_close_to_exact_ranks(spark, tiny):
    approx = {r.query_id: r for r in recognition.approx_similarity_quantiles(spark, tiny).collect()}
    ranks = recognition.similarity_ranking(spark, tiny).collect()
    by_query = {}
    for r in ranks:
        by_query.setdefault(r.query_id, []).append(r.similarity)
    for qid, sims in by_query.items():
        sims.sort()
        n = len(sims)
        for q, value in ((0.1, approx[qid].p10), (0.5, approx[qid].p50), (0.9, approx[qid].p90)):
            positions = [i + 1 for i, s in enumerate(sims) if s == value]
            target = -(-int(q * n * 1000) // 1000)
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n) + (positions[-1] - positions[0])


def test_sampled_accuracy_uses_all_queries_when_few(spark, small):
    row = recognition.approx_accuracy_sampled(spark, small).collect()[0]
    full = {r.true_label: r for r in recognition.holdout_accuracy(spark, small).collect()}["all"]
    assert row.sampled == full.queries and row.accuracy == pytest.approx(full.accuracy)
