"""Items found in documents against a comparison of all pairs."""

import random
import re

from nearvote.llm.decontamination import contained_items


def plain(text, n=5):
    words = re.findall(r"\w+", (text or "").lower())
    n = min(n, len(words))
    return {" ".join(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def test_against_all_pairs(spark, doc_rows):
    rng = random.Random(1)
    words = ["Été", *(f"w{i}" for i in range(60))]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([3, 5, 6, 12, 30, 70])))) for i in range(60)]
    items += [(100, None), (101, ""), (102, "!?"), (103, items[8][1]), (None, items[9][1])]
    rows = []
    for d in range(120):
        text = rng.choices(words, k=rng.choice([0, 3, 40, 900]))
        for _ in range(2):
            part = (rng.choice(items)[1] or "").split()
            if part and rng.random() < 0.5:
                part[rng.randrange(len(part))] = "changed"
            at = rng.randint(0, len(text))
            text[at:at] = part
        rows.append((d, rng.choice([" ", "\n", ", "]).join(text).upper()))
    rows += [(500, None), (None, items[0][1]), (501, items[0][1]), (501, items[0][1]), (502, "“" + items[5][1] + "”…")]
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id bigint, text string, doc_id int")
    got = {(r.doc_id, r.item_id): (r.shared, r.shingles) for r in contained_items(doc_rows(rows), bench).collect()}
    want = {}
    for d, text in rows:
        for i, item in items:
            a, b = plain(item), plain(text)
            if a and d is not None and i is not None and len(a & b) / len(a) >= 0.8:
                want[d, i] = (len(a & b), len(a))
    assert len(want) > 50 and got == want


def test_empty_tables(spark, doc_rows):
    bench = spark.createDataFrame([(1, "one two three four five six")], "item_id bigint, text string")
    assert contained_items(doc_rows([]), bench).count() == 0
    assert contained_items(doc_rows([(1, "one two three four five six")]), bench.limit(0)).count() == 0
