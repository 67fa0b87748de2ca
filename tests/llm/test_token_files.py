"""Coded files and flat files give back what went in."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nearvote.llm import rans, token_files
from nearvote.llm.files import write_binary
from nearvote.llm.separators import document_lengths


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 3_000_000), st.integers(1, 60_000), st.integers(0, 99))
def test_codec_round_trip(size, kinds, seed):
    rng = np.random.default_rng(seed)
    ids = (rng.zipf(1.4, size % 50_000 if seed else size) % kinds).astype("<u4")
    used, counts = np.unique(np.append(ids, 7), return_counts=True)
    codes = rans.Table(used, counts)
    block = rans.Block(rans.encode(ids, codes))
    assert (block.decode(codes) == ids).all()
    for k in range(len(block.first_word)):
        at = k * rans.CHECKPOINT_ROWS * rans.LANES
        part = block.decode_from(k, codes)
        assert (part == ids[at:at + len(part)]).all()


def test_damage_is_noticed():
    codes = rans.Table(np.array([5]), np.array([3]))
    data = bytearray(rans.encode(np.array([5, 5, 5], "<u4"), codes))
    data[-1] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        rans.Block(bytes(data))


@pytest.mark.parametrize("block", [3, 1 << 20])
def test_stored_documents(spark, doc_rows, tokenizer_file, tmp_path, monkeypatch, block):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", block)
    rows = [(9, "Nine, nine."), (2, None), (4, ""), (None, "no id"), (5, "é word " * 3000), (5, "é word " * 3000), (-1, "minus")]
    token_files.write_token_files(doc_rows(rows), tokenizer_file, f"{tmp_path}/t")
    got = token_files.read_token_files(spark, f"{tmp_path}/t").orderBy("start").collect()
    t = Tokenizer.from_file(tokenizer_file)
    start = 0
    for r, (i, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        want = t.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (i, start, want)
        start += len(want)


def test_no_documents(spark, doc_rows, tokenizer_file, tmp_path):
    token_files.write_token_files(doc_rows([]), tokenizer_file, f"{tmp_path}/t")
    assert token_files.read_token_files(spark, f"{tmp_path}/t").count() == 0


@pytest.mark.parametrize("block_bytes", [2, 6, 1 << 20])
def test_separators_across_blocks(spark, tmp_path, block_bytes):
    docs = [b"", b"\x05\x00", b"\x05\x00\x01\x02" * 9, b"", b"\x00\x01" * 5]
    df = spark.createDataFrame([(i, bytearray(d)) for i, d in enumerate(docs)], "i int, ids binary").coalesce(1)
    write_binary(df.sortWithinPartitions("i"), F.col("ids"), f"{tmp_path}/f", end=b"\x01\x00")
    (tmp_path / "f" / "part-99999.txt").write_bytes(b"\x07\x00\x01\x00\x07\x00\x08\x00")
    out = document_lengths(spark, f"{tmp_path}/f", end_id=1, block_bytes=block_bytes).orderBy("path", "number").collect()
    lengths = [len(d) // 2 + 1 for d in docs]
    starts = np.cumsum([0, *lengths])[:-1].tolist()
    want = [(k, s, n, True) for k, (s, n) in enumerate(zip(starts, lengths))] + [(0, 0, 2, True), (1, 2, 2, False)]
    assert [(r.number, r.start, r.n_tokens, r.ended) for r in out] == want


def test_half_an_id_is_an_error(spark, tmp_path):
    (tmp_path / "part-0.txt").write_bytes(b"\x07\x00\x01")
    with pytest.raises(Exception, match="ends inside an id"):
        document_lengths(spark, str(tmp_path), end_id=1).count()
