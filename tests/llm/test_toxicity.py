"""Term matching against plain edit distances, quotation, and held-out accuracy on made-up rows."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from nearvote.llm.toxicity import FUZZY_STEM, FUZZY_WORD, Lexicon, TermAutomaton, _Matches, learn, toxicity, weigh_terms

TERMS = {"abcab": False, "abc": False, "bca": True, "bcabcabc": True, "aabbccaa": False}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@settings(max_examples=1500, deadline=None)
@given(st.text("abcd", max_size=11))
def test_automaton_is_edit_distance(word):
    best = 0.0
    for term, stem in TERMS.items():
        allowed = len(term) >= (FUZZY_STEM if stem else FUZZY_WORD)
        for part in [word[:k] for k in range(len(word) + 1)] if stem else [word]:
            if part == term:
                best = 1.0
            elif allowed and part[:1] == term[:1] and distance(part[1:], term[1:]) == 1:
                best = max(best, 0.5)
    assert TermAutomaton(TERMS).match(word) == best


def test_quotation_counts_apart():
    matches = _Matches(Lexicon({"zorgon": False}))
    assert weigh_terms(b"You Zorgon, you zorgun!", matches) == (1.5, 0.0)
    plain, quoted = weigh_terms("They wrote “zorgon” on the wall".encode(), matches)
    assert plain < 0.01 and quoted > 0.99
    assert weigh_terms(b"clean words only", matches) == (0.0, 0.0)


def made_up_documents(n, seed):
    """Random words; toxic texts hold an invented slur or an invented stem with an ending."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioumnrst", k=rng.randint(2, 9))) for _ in range(800)]
    rows, labels = [], []
    for i in range(n):
        text, toxic = rng.choices(words, k=60), int(rng.random() < 0.25)
        for _ in range(3 * toxic):
            text.insert(rng.randrange(60), rng.choice(["Zorgon!", "blixx" + rng.choice(words)]))
        rows.append((i, " ".join(text)))
        labels.append((i, toxic))
    return rows, labels


def test_learned_scores_tell_toxic_texts(spark, doc_rows):
    rows, labels = made_up_documents(600, 1)
    truth = spark.createDataFrame([*labels[:400], (None, 1), (3, None), (9999, 1)], "doc_id bigint, toxic int")
    rows += [(1000, None), (1001, ""), (1002, "a zorgin"), (None, "zorgon " * 3)]
    docs = doc_rows(rows)
    scores = [(r.doc_id, r.toxicity) for r in toxicity(docs, learn(docs, truth)).collect()]
    by_id = dict(scores)
    assert len(scores) == len(rows) and all(0 <= s <= 1 for _, s in scores)
    assert all((by_id[i] >= 0.3) == bool(toxic) for i, toxic in labels[400:])
    assert by_id[1000] == by_id[1001] == min(s for _, s in scores)
    assert by_id[1002] > by_id[1001] and by_id[None] > 0.9


def test_without_labels_or_documents(spark, doc_rows):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    lexicon = learn(doc_rows([(1, "some text")]), none)
    assert toxicity(doc_rows([(1, "some text")]), lexicon).first().toxicity < 0.3
    assert toxicity(doc_rows([]), lexicon).count() == 0
