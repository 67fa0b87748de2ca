"""Column functions: names, packing and distances, word splitting, pixel thresholds."""

import random
import struct
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nearvote.functions.names import decode_name, file_stem, first_char, image_stem
from nearvote.functions.vectors import pack_digits, squared_distance
from nearvote.plans import words


def test_names(spark):
    df = spark.createDataFrame([("a.b.png", "10_3", "1%20a+b_5", "file:/d/x/3_77.v2.png")], "n string, s string, e string, o string")
    r = df.select(
        file_stem("n").alias("stem"), first_char("s").alias("label"),
        decode_name("e").alias("decoded"), image_stem("o").alias("img"),
        file_stem(F.lit("noext")).alias("whole"),
    ).collect()[0]
    assert (r.stem, r.label, r.decoded, r.img, r.whole) == ("a", "1", "1 a+b_5", "3_77", "noext")


def _naive(a: str, b: str) -> int:
    return sum((int(x) - int(y)) ** 2 for x, y in zip(a, b))


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=0, max_value=2**31))
def test_packed_distance_equals_naive(spark, seed):
    rnd = random.Random(seed)
    dim = rnd.choice([1, 63, 64, 65, 400])

    def vec():
        alphabet = "01" if rnd.random() < 0.6 else "0123456789"
        return "".join(rnd.choice(alphabet) for _ in range(dim))

    pairs = [(vec(), vec()) for _ in range(20)]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select(pack_digits("a", dim).alias("qa"), pack_digits("b", dim).alias("sb"), "a", "b").select(
        "a", "b", squared_distance("qa", "sb", dim).alias("d2")
    ).collect()
    for r in got:
        assert r.d2 == _naive(r.a, r.b)


def test_single_space_word_split(spark):
    df = spark.createDataFrame([("a b",), ("  B  a.",)], "value string")
    got = {r.word: r["count"] for r in words.count_words(df).collect()}
    assert got == {"": 3, "B": 1, "a": 1, "a.": 1, "b": 1}


def test_empty_line_is_one_empty_word(spark):
    df = spark.createDataFrame([("",), ("x\ty z",)], "value string")
    got = {r.word: r["count"] for r in words.count_words(df).collect()}
    assert got == {"": 1, "x\ty z": 1}


def test_document_lines(spark):
    df = spark.createDataFrame([(1, "a\r\nb\rc\n"), (2, ""), (3, None), (4, "x\n\n")], "doc_id bigint, text string")
    got = sorted((r.doc_id, r.value) for r in words.document_lines(df).collect())
    assert got == [(1, "a"), (1, "b"), (1, "c"), (4, ""), (4, "x")]


def _png(path, width, height, color_type, rows, palette=None):
    def chunk(tag, data):
        return struct.pack(">I", len(data)) + tag + data + struct.pack(">I", zlib.crc32(tag + data) & 0xFFFFFFFF)

    raw = b"".join(b"\x00" + bytes(r) for r in rows)
    body = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0))
    if palette:
        body += chunk(b"PLTE", bytes(c for rgb in palette for c in rgb))
    body += chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
    path.write_bytes(body)
