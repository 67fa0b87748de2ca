"""Fingerprints bit by bit, and classes against links between all pairs."""

import random

from xxhash import xxh64_intdigest

from nearvote.llm.simhash import links, near_duplicates, simhash, with_possible_partner


def plain_simhash(text, n):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()]
    if not words:
        return 0
    n = min(n, len(words))
    h = [xxh64_intdigest(b" ".join(words[i:i + n]), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def classes(values, distance):
    """Smallest index reachable over pairs within `distance` bits, by trying all pairs."""
    root = list(range(len(values)))
    for _ in values:
        for i, x in enumerate(values):
            root[i] = min(root[j] for j, y in enumerate(values) if (x ^ y).bit_count() <= distance)
    return root


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_links_connect_all_near_fingerprints(spark):
    rng = random.Random(5)
    values = []
    for _ in range(25):  # chains whose steps differ in up to six bits
        x = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 3, 6])):
            values.append(x)
            for b in rng.sample(range(64), rng.randint(1, 6)):
                x ^= 1 << b
    values = sorted(set(values))
    prints = spark.createDataFrame([(signed(v),) for v in values], "fp bigint")
    kept = with_possible_partner(prints, 4)
    near = {signed(x) for x in values for y in values if x != y and (x ^ y).bit_count() <= 4}
    assert near <= {r.fp for r in kept.collect()}
    index = {signed(v): i for i, v in enumerate(values)}
    root = list(range(len(values)))
    pairs = [(index[r.a], index[r.b]) for r in links(kept, 4).collect()]
    for _ in values:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    assert root == classes(values, 4)


def test_documents(doc_rows):
    rng = random.Random(3)
    words = [f"W{i}" for i in range(500)]
    base = [rng.choice(words) for _ in range(400)]
    rows = [(7, " ".join(base)), (3, " ".join(base)), (9, " ".join([*base[:-1], "Other"])), (4, "\t\n "), (2, None), (8, ""),
            (5, "two words"), (5, "two words"), (None, "Two WORDS"), (None, "é alone"), (6, " ".join(rng.choice(words) for _ in range(70_000)))]
    out = near_duplicates(doc_rows(rows)).collect()
    prints = [plain_simhash(t, 4) for _, t in rows]
    assert [simhash(t.encode() if t is not None else None, 4) for _, t in rows] == prints
    order = classes(prints, 4)
    want = []
    for (i, _), p, c in zip(rows, prints, order):
        ids = [j for (j, _), d in zip(rows, order) if d == c and j is not None]
        want.append((i, signed(p), min(ids, default=None)))

    def key(r):
        return tuple((x is not None, x or 0) for x in r)

    assert sorted(map(tuple, out), key=key) == sorted(want, key=key)


def test_empty_table(doc_rows):
    assert near_duplicates(doc_rows([])).count() == 0
