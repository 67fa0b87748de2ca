"""Fast word splitting of UTF-8 texts."""

from __future__ import annotations

import re

from nearvote.llm.tokens import PUNCTUATION

SPACES = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))
OTHER_MARKS = re.compile(r"[^\w\s]")


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case words without punctuation."""
    if not text:
        return []
    if not text.isascii():
        text = OTHER_MARKS.sub(" ", text.decode("utf-8", "replace").lower()).encode()
    return text.lower().translate(SPACES).split()
