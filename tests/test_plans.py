"""Physical plan shape of the neighbour search."""

from nearvote.plans import embeddings, recognition


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_broadcasts_queries_and_prunes_columns(spark, tiny):
    plan = _plan(embeddings.classify_embeddings_binary(spark, tiny))
    assert "MapInArrow" in plan and "CartesianProduct" in plan  # of blocks, which hold no columns of their own
    assert "BroadcastNestedLoopJoin" not in plan and "_svec" not in plan
    assert "BatchEvalPython" not in plan
    assert "ReadSchema: struct<vec_id:bigint,embedding:array<float>,label:int>" in plan


def test_bitmap_search_keeps_python_out_of_the_pair_loop(spark, tiny):
    df = recognition.classify_query_bitmaps(spark, tiny)
    plan = _plan(df)
    assert "MapInArrow" in plan and "CartesianProduct" in plan  # of blocks, which hold no columns of their own
    assert "BroadcastNestedLoopJoin" not in plan and "_svec" not in plan
    # packing is an Arrow UDF on the scan side; no row-at-a-time Python UDF anywhere
    assert "BatchEvalPython" not in plan
    samples = _plan(recognition._sample_side(recognition.inputs(spark, tiny)[0]))
    assert "BatchEvalPython" not in samples
    assert "ReadSchema: struct<line_id:bigint,file_name:string,value:string>" in samples
