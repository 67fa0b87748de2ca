"""Each stage drops what it should and keeps every other row and column."""

import pytest

import corpus_pipeline
from nearvote.sources.tables import table

WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"


@pytest.fixture
def stored(spark, tmp_path):
    """Stores made-up rows of (doc_id, text) with columns named like those that the stages use."""

    def store(rows):
        data = [(i, t, 0.9, "x", k) for k, (i, t) in enumerate(rows)]
        path = str(tmp_path / "docs")
        spark.createDataFrame(data, "doc_id bigint, text string, toxicity double, doc string, row bigint").repartition(3).write.parquet(path)
        return spark.read.parquet(path)

    return store


def numbers(df):
    return sorted(r.row for r in df.collect())


def test_toxic_documents_go(spark, data_root, stored):
    data = str(data_root / "sf0.1")  # enough labels to learn from
    labels = table(spark, data, "labels").filter("toxic = 1").select("doc_id")
    bad = [r.text for r in table(spark, data, "documents").join(labels, "doc_id").collect()]
    docs = stored([(1, WORDS), (None, None), (2, ""), (2, "word " * 20_000)] + [(None, t) for t in bad])
    kept = corpus_pipeline.without_toxic(spark, docs, data)
    assert kept.columns == docs.columns and {r.toxicity for r in kept.collect()} == {0.9}
    assert numbers(kept)[:4] == [0, 1, 2, 3] and len(numbers(kept)) <= 4 + 0.2 * len(bad)


def test_one_row_of_each_group_of_copies_stays(spark, tiny, stored):
    rows = [(7, WORDS), (None, WORDS), (7, "another text under the same id " * 3), (None, "a text without an id " * 4), (8, WORDS.upper()), (9, None), (10, "")]
    kept = corpus_pipeline.without_near_copies(spark, stored(rows), tiny)
    left = numbers(kept)
    assert {2, 3} <= set(left) and len(set(left) & {0, 1, 4}) == 1 and len(set(left) & {5, 6}) == 1 and len(left) == 4


def test_benchmark_passages_go(spark, tiny, stored):
    item = next(r.text for r in table(spark, tiny, "benchmark").collect() if len((r.text or "").split()) > 8)
    rows = [(3, f"{WORDS} {item} {WORDS}"), (3, WORDS), (None, item), (None, "nothing known"), (4, None)]
    assert numbers(corpus_pipeline.without_benchmarks(spark, stored(rows), tiny)) == [1, 3, 4]


def test_empty_table_and_whole_run(spark, tiny, stored):
    docs = stored([])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tiny).count() == 0
    pieces = corpus_pipeline.run(spark, tiny)
    known = {r.doc_id for r in table(spark, tiny, "documents").collect()}
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} <= known and pieces.count() > 0
