"""Scores against a plain model in dictionaries, and on texts that were held out."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nearvote.llm import language_model


def plain_scores(rows, training):
    """Word and word-pair scores by reading each text with counts kept in dictionaries."""
    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    train = [tokens(t) for i, t in rows if training(i)]
    single = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["start", *t], t))
    states = Counter(a for t in train for a in ["start", *t[:-1]])
    arcs = Counter(a for a, _ in pairs)
    n, v = sum(single.values()), len(single)
    out = []
    for i, text in rows:
        t, base, score = tokens(text), 0.0, 0.0
        for a, b in zip(["start", *t], t):
            p = (single[b] + 0.1) / (n + 0.1 * (v + 1))
            base += math.log10(p)
            c = states[a]
            score += math.log10(max(pairs[a, b] - 0.75, 0) / c + 0.75 * arcs[a] / c * p if c else p)
        out.append((i, training(i), len(t), sum(single[b] > 0 for b in t), n, base, score))
    return out


@pytest.mark.parametrize("batch_bytes", [300, 1 << 24])
def test_against_dictionaries(doc_rows, monkeypatch, batch_bytes):
    monkeypatch.setattr(language_model, "BATCH_BYTES", batch_bytes)
    rng = random.Random(2)
    words = ["The", "the", "é", "É", *(f"w{k}" for k in range(30))]
    rows = [(i, " ".join(rng.choices(words, weights=range(1, 35), k=rng.choice([0, 1, 9, 200])))) for i in range(40)]
    rows += [(50, None), (None, "the é"), (3, rows[3][1]), (60, "never seen")]
    got = language_model.score_texts(doc_rows(rows), F.col("doc_id") % 5 != 0).collect()
    want = plain_scores(rows, lambda i: i is not None and i % 5 != 0)
    for a, b in zip(sorted(map(tuple, got), key=lambda r: (str(r[0]), r[6])), sorted(want, key=lambda r: (str(r[0]), r[6])), strict=True):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], rel=1e-5)


def test_pairs_of_a_frequent_word_are_spread():
    texts = pa.chunked_array([[" ".join(f"the w{k}" for k in range(8000)).encode()]])
    frequent = np.array([language_model.token_hashes(b"the")[0]])
    sent = language_model.Batch(texts, 8, frequent).messages(0, np.array([True])).to_pylist()
    sizes = [sum(len(x) for x in row.values() if isinstance(x, bytes)) for row in sent]
    assert max(sizes) < sum(sizes) / 4


def test_word_order_is_learned(doc_rows):
    rows = [(i, "a b c d " * 20) for i in range(8)] + [(10, "a b c d a b c d"), (11, "d c b a d c b a")]
    by_id = {r.doc_id: r for r in language_model.score_texts(doc_rows(rows), F.col("doc_id") < 10).collect()}
    assert by_id[10].score > by_id[10].base_score + 2 > by_id[11].score
    assert by_id[10].base_score == pytest.approx(by_id[11].base_score)


def test_nothing_to_learn_from(doc_rows):
    assert language_model.score_texts(doc_rows([]), F.lit(True)).count() == 0
    row = language_model.score_texts(doc_rows([(1, "some words")]), F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score == pytest.approx(0)
