"""Packed sequences hold every id once, in order; cuts are the cheapest ones."""

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nearvote.llm.packing import SEQUENCE_COST, best_cuts, pack


def cheapest(places, penalty, length):
    """The cost of the best cuts, by trying every start for every end."""
    cost = {places[0]: 0}
    for p, extra in list(zip(places, penalty))[1:]:
        options = [
            c + (0 if (n := p - q) & (n - 1) == 0 else length - n) for q, c in cost.items() if 0 < p - q <= length
        ]
        cost[p] = min(options) + extra + SEQUENCE_COST
    return cost[places[-1]]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 20), st.sampled_from([0, 12, 96])), min_size=1, max_size=40))
def test_cuts_are_cheapest(steps):
    places = np.concatenate([[0], np.cumsum([s for s, _ in steps])])
    penalty = np.array([0, *(p for _, p in steps)])
    cuts = best_cuts(places, penalty, 32, final=True)
    by_place = dict(zip(places.tolist(), penalty.tolist()))
    cost = 0
    for a, b in zip([0, *cuts], cuts):
        n = b - a
        assert 0 < n <= 32
        cost += (0 if n & (n - 1) == 0 else 32 - n) + by_place[b] + SEQUENCE_COST
    assert cuts[-1] == places[-1] and cost == cheapest(places.tolist(), penalty.tolist(), 32)


def test_every_id_once_in_order(doc_rows, tokenizer_file):
    rows = [(1, "One two. Three four!"), (2, None), (3, ""), (None, "no id"), (5, "word " * 5000), (5, "word " * 5000), (6, "x. " * 700)]
    out = pack(doc_rows(rows).coalesce(1), tokenizer_file, length=64).collect()
    t = Tokenizer.from_file(tokenizer_file)
    want = [t.encode(x or "", add_special_tokens=False).ids + [1] for _, x in rows]
    got = np.frombuffer(b"".join(r.ids for r in out), "<u4").tolist()
    assert got == [i for ids in want for i in ids]
    assert {r.doc_tokens for r in out if r.doc_id is None} == {len(want[3])}
    sequences = defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for pieces in sequences.values():
        assert [o for o, _ in pieces] == np.cumsum([0, *(n for _, n in pieces)])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 64


def test_empty_table(doc_rows, tokenizer_file):
    assert pack(doc_rows([]), tokenizer_file).count() == 0
