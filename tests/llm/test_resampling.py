"""Checksums of spans, and draws against a plain recomputation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearvote.llm.crc_spans import crc32_spans
from nearvote.llm.resampling import benchmark_like_documents, resample
from nearvote.sources.tables import table


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.binary(min_size=1, max_size=9), st.binary(min_size=60, max_size=300)), min_size=1, max_size=20))
def test_checksums_of_spans(spans):
    ends = np.cumsum([len(s) for s in spans])
    got = crc32_spans(np.frombuffer(b"".join(spans), np.uint8), ends - [len(s) for s in spans], ends)
    assert got.tolist() == [zlib.crc32(s) for s in spans]


def test_checksum_of_a_very_long_span():
    data = np.random.default_rng(1).integers(0, 256, 5_000_003, dtype=np.uint8)
    assert crc32_spans(data, np.array([2]), np.array([len(data)])).tolist() == [zlib.crc32(data[2:].tobytes())]


def features(text, longest):
    lower = (text or "").encode().lower().decode("latin-1")  # one character for each byte
    words = [w.encode("latin-1") for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]
    runs = [b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), runs


def plain_draw(docs, target, percent, min_words, longest, buckets, seed):
    """The same result with dictionaries: {(doc_id, n_features, weight, score, rank)}."""
    s, t = Counter(), Counter()
    for texts, counts in (([x for _, x in docs], s), (target, t)):
        for text in texts:
            counts.update(zlib.crc32(f) % buckets for f in features(text, longest)[1])
    S, T = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        words, runs = features(text, longest)
        weight = sum(gain[zlib.crc32(f) % buckets] for f in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((doc_id, len(runs), weight, score, words))
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = able[: percent * len(able) // 100]
    out = [(*r[:4], i) for i, r in enumerate(drawn, 1)]
    for r in drawn:
        rows.remove(r)
    return Counter(out + [(*r[:4], None) for r in rows])


@pytest.mark.parametrize("longest", [1, 3])
def test_draws_match_a_plain_recomputation(spark, doc_rows, longest):
    words = ["alpha", "Beta", "ÉCOLE", "7", "x" * 200, "naïve-ish", "the", "a.b"]
    rng = np.random.default_rng(3)
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 30)))) for i in range(200)]
    docs += [(None, None), (None, "no id " * 9), (7, "repeated id " * 9), (201, ""), (202, "—…!"), (203, "the " * 50_000), (5, docs[5][1])]
    target = ["the alpha the alpha", None, "", "école"]
    frame = spark.createDataFrame([(x,) for x in target], "text string")
    got = resample(doc_rows(docs), frame, percent=30, min_words=5, longest=longest, buckets=50, seed=9)
    rows = Counter(tuple(r) for r in got.select("doc_id", "n_features", "weight", "score", "rank").collect())
    assert rows == plain_draw(docs, target, 30, 5, longest, 50, 9)


def test_empty_tables(spark, doc_rows):
    none = spark.createDataFrame([], "text string")
    assert resample(doc_rows([]), none).count() == 0
    assert resample(doc_rows([(1, "a b")]), none, min_words=1, percent=100).first()["rank"] == 1


def test_stored_documents(spark, data_root):
    odd = str(data_root / "odd")
    docs = [tuple(r) for r in table(spark, odd, "documents").select("doc_id", "text").collect()]
    target = [r.text for r in table(spark, odd, "benchmark").collect()]
    got = Counter(map(tuple, benchmark_like_documents(spark, odd).collect()))
    assert got == plain_draw(docs, target, 10, 20, 1, 10_000, 2024)
