"""Planned slots against best fit piece by piece, and packed documents against their texts."""

import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nearvote.llm.best_fit import filled_sequences, pack_best_fit, plan_slots


def sequences_of(slots):
    """The (offset, length) pairs in each sequence, and how often each rank of each length got a slot."""
    held, ranks = defaultdict(list), defaultdict(int)
    for size, rank, pieces, sequence, offset in slots:
        for i in range(pieces):
            held[sequence + i].append((offset, size))
            ranks[size, rank + i] += 1
    return held, ranks


def one_by_one(sizes, length):
    """Number of sequences when each piece, longest first, goes where the least space is left."""
    free = []
    for n in sorted(sizes, reverse=True):
        space, i = min(((f, i) for i, f in enumerate(free) if f >= n), default=(length, len(free)))
        free[i:i + 1] = [space - n]
    return len(free)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_equals_best_fit_piece_by_piece(sizes):
    held, ranks = sequences_of(plan_slots(np.bincount(sizes, minlength=25).astype(int), 24))
    assert dict(ranks) == {(n, r): 1 for n in set(sizes) for r in range(sizes.count(n))}
    for pieces in held.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 24
    assert len(held) == one_by_one(sizes, 24)


def test_plan_does_not_grow_with_the_documents():
    counts = np.random.default_rng(0).integers(1, 1000, 1025)
    assert len(plan_slots(counts * 10**6, 1024)) < 2 * len(plan_slots(counts, 1024)) < 200_000


def test_every_id_once(doc_rows):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(1, "One two. Three four!"), (2, None), (3, ""), (None, "no id"), (5, "word " * 500), (5, "word " * 500), (6, "x.\n " * 70)]
    rows += [(i, "many words " * (i % 13)) for i in range(10, 200)]
    out = pack_best_fit(doc_rows(rows), tokenizer, length=64).collect()
    t = Tokenizer.from_file(tokenizer)
    want = sorted(t.encode(x or "", add_special_tokens=False).ids + [2] for _, x in rows)
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        docs[r.doc_id, r.piece].append(np.frombuffer(r.ids, "<u4").tolist())
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) // 4 and (r.length == 64 or r.piece == 0)
    got = []
    for (doc_id, piece), found in docs.items():
        if piece == 0:
            parts = [found, *(docs[doc_id, k] for k in range(1, 99) if (doc_id, k) in docs)]
            got += [sum(p, []) for p in zip(*parts)]
    assert sorted(got) == want
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 64
    assert len(sequences) == one_by_one([r.length for r in out], 64)
    assert pack_best_fit(doc_rows([]), tokenizer).count() == 0


def test_stored_documents_fill_their_sequences(spark, small):
    out = filled_sequences(spark, small).toPandas()
    assert (out.groupby("sequence_id").length.sum() <= 1024).all()
    assert out.sequence_id.nunique() <= 1.01 * out.length.sum() / 1024 + 1
    assert out.groupby("doc_id").length.sum().equals((out.start + out.length).groupby(out.doc_id).max())
