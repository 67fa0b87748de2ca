"""The blocked pairing used for large query sides gives the broadcast answer."""

from nearvote.operators import neighbors as nb
from nearvote.operators import voting
from nearvote.plans import recognition


def _classify(samples, queries, broadcast_queries):
    near = nb.nearest(
        recognition._sample_side(samples), recognition._query_side(queries), recognition.bitmap_distance, 20,
        sample_key=recognition.SAMPLE_KEY, tie_break=recognition.TIE_BREAK, broadcast_queries=broadcast_queries,
    )
    return sorted(tuple(r) for r in voting.classify(near).collect())


def test_blocked_equals_broadcast(spark, tiny, monkeypatch):
    samples, queries = recognition.inputs(spark, tiny)
    monkeypatch.setattr(nb, "DEFAULT_QUERY_BLOCK", 2)
    blocked = _classify(samples, queries, broadcast_queries=1)
    broadcast = _classify(samples, queries, broadcast_queries=nb.DEFAULT_BROADCAST_QUERIES)
    assert blocked == broadcast and len(blocked) > 0


def test_blocked_plan_has_no_nested_loop(spark, tiny):
    samples, queries = recognition.inputs(spark, tiny)
    pairs = nb.all_pairs(recognition._sample_side(samples), recognition._query_side(queries), q_blocks=3)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
