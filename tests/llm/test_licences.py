"""Phrase places against a plain search, and notices by name."""

import random
import re

from nearvote.llm.licences import PHRASES, document_licences, licence_notices


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for label, phrase in PHRASES:
        p = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i:i + len(p)] == p]
    return len(words), sorted(places)


def test_phrases_are_found_everywhere(spark, tmp_path):
    rng = random.Random(4)
    parts = ["cc", "by", "CC-BY", "general", "public", "license", "General Public License", "all", "rights", "reserved",
             "All rights\nreserved", "é", "e\x7f", "É", "x_y", "…", "the", "7", "ſ", "K"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.choice([1, 5, 40, 2000])))) for i in range(80)]
    rows += [(200, None), (201, ""), (None, "cc by"), (3, "all rights reserved"), (3, "all rights reserved")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, labels string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, document_licences(spark, str(tmp_path)).drop("labels", "score").collect()), key=str)
    want = []
    for i, text in rows:
        n, places = plain(text)
        at = [p for p, _ in places]
        want.append((i, n, len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))))
    assert got == sorted(want, key=str)


def test_notices_by_name(doc_rows):
    rows = [
        (1, "Text. Licensed under the Apache License, Version 2.0."),
        (2, "Released under the MIT License."),
        (3, "The apache license of a version that we discussed"),
        (4, "Permission is hereby granted, free of charge, to any person obtaining a copy of THIS software"),
        (5, "Licensed under CC BY-NC 4.0."),
        (6, "mit"),
    ]
    got = {r.doc_id: sorted({n.label for n in r.notices}) for r in licence_notices(doc_rows(rows)).collect()}
    assert got == {1: ["apache-2.0"], 2: ["mit"], 3: [], 4: ["mit"], 5: ["cc-by", "cc-by-nc"], 6: []}


def test_empty_table(doc_rows):
    assert licence_notices(doc_rows([])).count() == 0
