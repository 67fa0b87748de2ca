"""Find licence notices by a positional index of their rarest words.

The index holds, for each notice, only the words that the fewest documents use.  A
document's words are looked up there, and postings that agree on where the notice
would begin make it a candidate.  It counts if its key phrase stands at its place and
enough of the other words, weighted by rarity, do too.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearvote.sources.tables import table

#: Phrases that name a licence by themselves, wherever they stand.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

#: Label, opening words and key phrase of common notices.
NOTICES = (
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl", "it under the terms of the gnu general public license as published by the free software foundation", "general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("lgpl", "it under the terms of the gnu lesser general public license", "lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "released into the public domain"),
)
#: Rarest words of a notice that the index holds, and how many of them must agree.
RARE_WORDS = 3
AGREE = 2
#: Least share of a notice's words, weighted by rarity, that must stand at their places.
SHARE = 0.7

SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
TO_SPACES = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))


def words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, in lower case."""
    return (text or b"").lower().translate(TO_SPACES).split()


class Index:
    """The notices, with the rarity of their words in a corpus of `documents`."""

    def __init__(self, frequency: dict[bytes, int], documents: int):
        self.notices = [(label, words(text.encode()), words(key.encode()), False) for label, text, key in NOTICES]
        self.notices += [(label, words(text.encode()), words(text.encode()), True) for label, text in PHRASES]
        self.idf = {w: math.log((documents + 1) / (frequency.get(w, 0) + 0.5)) for n in self.notices for w in n[1]}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed, self.key_at = [], []
        for number, (_, text, key, phrase) in enumerate(self.notices):
            rare = sorted(range(len(text)), key=lambda i: (-self.idf[text[i]], i))[: 1 if phrase else RARE_WORDS]
            for i in rare:
                self.postings[text[i]].append((number, i))
            self.needed.append(1 if phrase else AGREE)
            self.key_at.append(next(i for i in range(len(text)) if text[i:i + len(key)] == key))

    def find(self, text: list[bytes]) -> list[tuple[str, int, int, float, bool]]:
        """Label, first word, number of words, score and whether it is a phrase, for each notice in a text."""
        votes: Counter[tuple[int, int]] = Counter()
        for at in [i for i, w in enumerate(text) if w in self.postings]:
            votes.update((number, at - i) for number, i in self.postings[text[at]])
        found = []
        for (number, start), n in sorted(votes.items()):
            label, notice, key, phrase = self.notices[number]
            at = start + self.key_at[number]
            if n < self.needed[number] or at < 0 or text[at:at + len(key)] != key:
                continue
            there = [0 <= start + i < len(text) and text[start + i] == w for i, w in enumerate(notice)]
            weights = [self.idf[w] for w in notice]
            score = sum(w for w, ok in zip(weights, there) if ok) / sum(weights)
            if score >= SHARE:
                found.append((label, max(0, start), len(notice), min(1.0, score), phrase))
        return found


def document_frequencies(rows: DataFrame) -> tuple[dict[bytes, int], int]:
    """In how many of all documents each word of a notice stands, and the number of documents."""
    wanted = {w for _, text, *_ in (*NOTICES, *PHRASES) for w in words(text.encode())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count: Counter[bytes] = Counter()
        for b in batches:
            count[b""] += b.num_rows
            for text in b.column(1):
                count.update(wanted.intersection(words(text.as_py())))
        yield pa.record_batch([pa.array(list(count), pa.binary()), pa.array(list(count.values()), pa.int64())], ["word", "n"])

    total = rows.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(r.word): r.n for r in total.collect()}  # a row for each word of the notices at most
    return found, found.pop(b"", 0)


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `n_words` and `notices`: label, first word, words, score and whether a bare phrase, for each place.

    Null texts count as empty.  Rows with null or repeated ids are scanned like any other.
    An empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    index = Index(*document_frequencies(rows))
    place = pa.struct(
        [("label", pa.string()), ("first", pa.int64()), ("words", pa.int64()), ("score", pa.float64()), ("phrase", pa.bool_())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts, places = [], []
            for text in b.column(1):
                own = words(text.as_py())
                counts.append(len(own))
                places.append([dict(zip(("label", "first", "words", "score", "phrase"), p)) for p in index.find(own)])
            yield pa.record_batch([b.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place))], ["doc_id", "n_words", "notices"])

    schema = "doc_id bigint, n_words bigint, notices array<struct<label string, first bigint, words bigint, score double, phrase boolean>>"
    return rows.mapInArrow(run, schema)


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, how often licence phrases stand in it, where, and the labels of all its notices."""
    found = licence_notices(table(spark, tables, "documents")).withColumn("base", F.filter("notices", lambda n: n.phrase))

    def labels(places: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda n: n.label))), ",")

    starts = F.transform("base", lambda n: n.first)
    return found.select(
        "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("base").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n.score)), F.lit(0.0)).alias("score"),
    )
