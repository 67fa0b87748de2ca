"""Word-wise ids against encoding the whole text."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nearvote.llm.tokens import byte_level_ids, default_tokenizer, word_ids

PARTS = st.sampled_from(
    ["Word", "word,", "it's", "don't.", "'s", "a1b2", "…", "é", "É.", "é", "»,", " ", "\x1c", "\x85", "日本", " ", "\n", "\t",
     "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "!!", "x'.", "K", "İ", "''", "3.14", " ", "_a_", "Å"]
)


@settings(max_examples=400, deadline=None)
@given(st.lists(PARTS | st.text(max_size=6), max_size=12).map("".join))
def test_words_give_the_ids_of_the_text(text):
    text = text.encode("utf-8", "ignore").decode()
    want = Tokenizer.encode(word_ids(default_tokenizer()).tokenizer, text, add_special_tokens=False).ids
    assert np.frombuffer(word_ids(default_tokenizer()).encode(text.encode()), "<u4").tolist() == want


@settings(max_examples=400, deadline=None)
@given(st.lists(PARTS | st.sampled_from(["  ", " \n", "\r\n", "A"]) | st.text(max_size=6), max_size=12).map("".join))
def test_byte_level_words_give_the_ids_of_the_text(text):
    text = text.encode("utf-8", "ignore").decode()
    ids = byte_level_ids(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Tokenizer.encode(ids.tokenizer, text, add_special_tokens=False).ids
    assert np.frombuffer(ids.encode(text), "<u4").tolist() == want
