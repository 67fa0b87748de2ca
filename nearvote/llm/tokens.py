"""Token ids of whole texts: each distinct word goes through the tokenizer once per worker."""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words that one generation of a worker's memory holds.
REMEMBERED_WORDS = 500_000
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[int, int]:
    """The character by which byte-level tokenizers show each byte: itself if visible, else one from 256 on."""
    hidden = [*range(33), *range(127, 161), 173]
    return {byte: 256 + i for i, byte in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()
SHOWN_SPACE = chr(BYTE_LETTERS[32])


class Memory(dict):
    """Values made at first use.  When a generation is full, the last one is kept and older ones go."""

    def __init__(self, make: Callable[[bytes | str], bytes | None]):
        super().__init__()
        self.make, self.older = make, {}

    def __missing__(self, word: bytes | str) -> bytes | None:
        value = self.older.get(word)
        if value is None:
            value = self.make(word)
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


class WordIds:
    """Encodes texts to little-endian unsigned 32-bit ids, each distinct word once.

    The tokenizer must fold case, drop white space, keep each run of letters apart from
    punctuation and apply its model to a run's UTF-8 bytes.  Then a text's ids are those of
    its words in a row.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.stems = Memory(self.stem)
        self.words = Memory(self.word)

    def whole(self, text: bytes) -> bytes:
        ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def stem(self, word: bytes) -> bytes:
        shown = word.decode("utf-8", "replace")
        if not word.isascii():
            letters = unicodedata.normalize("NFC", shown).lower()
            latin = letters.isalpha() and max(letters) < "\u0250"
            shown = letters.encode().decode("latin-1").translate(BYTE_LETTERS) if latin else ""
        if shown.isalpha() or shown and not word.isascii():  # a run of letters is one unit of the model
            return array("I", [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()
        return self.whole(word)

    def word(self, word: bytes) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        if len(stem) < len(word) and stem[-1:].isalnum():
            return self.stems[stem] + self.stems[word[len(stem):]]
        return self.stems[word]

    def encode(self, text: bytes | None) -> bytes:
        """The ids of a UTF-8 text; null counts as empty."""
        if not text:
            return b""
        folded = text.lower()
        if any(s in folded for s in self.special):
            return self.whole(text)
        return b"".join(map(self.words.__getitem__, folded.split()))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One tokenizer for each file and Python worker."""
    return WordIds(path)


# White space as the Unicode property has it, for a character class.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the space before it, or white space up to such a space.
UNITS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
LEADING_WHITE = re.compile(f"[{WHITE}]")
MARKS = PUNCTUATION.decode()


class ByteLevelIds:
    """Encodes texts to little-endian unsigned 32-bit ids, for byte-level tokenizers.

    The tokenizer must keep each word with the one space before it and apart from other white
    space, split words before punctuation, and apply its model to the UTF-8 bytes of letters.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.stems = Memory(self.stem)
        self.after_space = Memory(self.spaced)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def stem(self, unit: str) -> bytes:
        if unit.lstrip(" ").isalpha():  # a run of letters is one unit of the model
            shown = unit.replace(" ", SHOWN_SPACE) if unit.isascii() else unit.encode().decode("latin-1").translate(BYTE_LETTERS)
            return array("I", [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()
        return self.whole(unit)

    def unit(self, unit: str) -> bytes:
        stem = unit.rstrip(MARKS)
        if len(stem) < len(unit) and stem[-1:].isalpha():
            return self.stems[stem] + self.stems[unit[len(stem):]]
        return self.stems[unit]

    def spaced(self, word: str) -> bytes | None:
        """The ids of a space and what follows it up to the next; none if the space belongs to other white space."""
        if word.isalpha():
            return self.stem(" " + word)
        if not word or LEADING_WHITE.match(word):
            return None
        return b"".join(map(self.unit, UNITS.findall(" " + word)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; null counts as empty."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self.whole(text)
        first, *words = text.split(" ")
        ids = list(map(self.after_space.__getitem__, words))
        if None in ids:
            return b"".join(map(self.unit, UNITS.findall(text)))
        return b"".join(map(self.unit, UNITS.findall(first))) + b"".join(ids)


@lru_cache(maxsize=2)
def byte_level_ids(path: str) -> ByteLevelIds:
    """One byte-level tokenizer for each file and Python worker."""
    return ByteLevelIds(path)


def token_ids(
    docs: DataFrame, tokenizer: str, *, width: int = 4, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`doc_id` and `ids` of each row, as little-endian unsigned integers of `width` bytes.

    `end_id`, if given, follows each document.  Null texts count as empty.
    """
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        for b in batches:
            ids = [words.encode(t.as_py()) + end for t in b.column(1)]
            if width != 4:
                ids = [np.frombuffer(x, "<u4").astype(f"<u{width}").tobytes() for x in ids]
            yield pa.record_batch([b.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids binary")
