"""Hash trees and proofs against a plain recomputation from the definition."""

import zlib
from hashlib import sha256

import pytest

from nearvote.llm import merkle
from nearvote.llm.merkle import document_manifest, folded, manifest
from nearvote.sources.tables import table


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """The top digest and each node's siblings by level, as (before, after) pairs."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        runs = [level[i:i + 8] for i in range(0, len(level), 8)]
        for path, i in zip(paths, at):
            run = runs[i // 8]
            path.append(("".join(run[:i % 8]), "".join(run[i % 8 + 1:])))
        at, level = [i // 8 for i in at], [H(*run) for run in runs]
    return level[0], paths


def forest(groups):
    """root, and (subroot, path) of every leaf, for {group: digests}, groups in their order."""
    tops = {g: tree(nodes) for g, nodes in groups.items()}
    root, upper = tree([t[0] for t in tops.values()])
    return root, {g: [(t[0], p + upper[k]) for p in t[1]] for k, (g, t) in enumerate(tops.items())}


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_proofs_of_uneven_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    sizes = {None: 3, "": 1, "a": 8, "a:b": 65, "é": 513} | {f"g{i:02}": 1 for i in range(10)}
    groups = {g: [H(str(g), str(i)) for i in range(n)] for g, n in sizes.items()}
    rows = [(g, i, d, i) for g, digests in groups.items() for i, d in enumerate(digests)]
    frame = spark.createDataFrame(rows, "lang string, doc_id bigint, digest string, start bigint").repartition(5)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    root, want = forest({g: groups[g] for g in order})
    got = manifest(frame).withColumn("again", folded("proof", "digest")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.root, r.again, r.start) == (root, root, r.doc_id)
        assert (r.subroot, [tuple(s) for s in r.proof]) == want[r.lang][r.doc_id]


def test_odd_rows(spark):
    layout = "lang string, doc_id bigint, digest string"
    assert manifest(spark.createDataFrame([], layout)).count() == 0
    one = manifest(spark.createDataFrame([("x", None, "aa")], layout)).first()
    assert (one.subroot, one.root, one.proof) == ("aa", "aa", [])
    same = manifest(spark.createDataFrame([("x", 1, "aa")] * 30 + [("x", None, "bb")], layout)).collect()
    assert len(same) == 31 and {r.root for r in same} == {tree(["bb"] + ["aa"] * 30)[0]}


def test_stored_documents(spark, data_root):
    odd = str(data_root / "odd")
    capitals = {c: c + 32 for c in range(65, 91)}
    groups, changed = {}, {}
    for r in sorted(table(spark, odd, "documents").collect(), key=lambda r: (r.lang is not None, (r.lang or "").encode(), r.doc_id)):
        head = [field(v) for v in (r.doc_id, r.source, r.lang, r.n_chars)]
        groups.setdefault(r.lang, []).append((r.doc_id, H(*head, field(r.text))))
        if zlib.crc32(str(r.doc_id).encode()) % 3 == 0:
            changed[r.doc_id] = H(*head, field(r.text and r.text.translate(capitals)))
    root, paths = forest({g: [d for _, d in rows] for g, rows in groups.items()})
    want = set()
    for g, rows in groups.items():
        for (doc_id, leaf), (subroot, path) in zip(rows, paths[g]):
            digest = changed.get(doc_id, leaf)
            for before, after in path:
                digest = H(before, digest, after)
            want.add((doc_id, leaf, subroot, root, H(*(b + a for b, a in path)), digest, digest == root))
    got = document_manifest(spark, odd).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert {r.verified for r in got} == {True, False}
