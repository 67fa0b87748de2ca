"""Column expressions for file names: decoding, stems and labels.

Training and query files carry their identity in the name: the base name is the
sample id and its first character is the label.  Listings percent-encode names
(`5 a` is listed as `5%20a`), so names are decoded before use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_name(name: Column | str) -> Column:
    """Decode `%XX` escapes as UTF-8, keeping a literal `+` as it is.

    `url_decode` follows form encoding and would turn `+` into a space, so `+` is
    escaped first.  A name with a malformed escape is kept undecoded.
    """
    col = F.col(name) if isinstance(name, str) else name
    protected = F.replace(col, F.lit("+"), F.lit("%2B"))
    return F.coalesce(F.try_url_decode(protected), col)


def base_name(path: Column | str) -> Column:
    """Last `/`-separated segment of a path or URI."""
    col = F.col(path) if isinstance(path, str) else path
    return F.substring_index(col, "/", -1)


def file_stem(name: Column | str) -> Column:
    """Text before the first dot; the whole name when it has none."""
    col = F.col(name) if isinstance(name, str) else name
    return F.substring_index(col, ".", 1)


def first_char(name: Column | str) -> Column:
    """First character of a name: the label of a sample or query."""
    col = F.col(name) if isinstance(name, str) else name
    return F.substring(col, 1, 1)


def is_ascii_digit(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike("^[0-9]$")


def image_stem(origin: Column | str) -> Column:
    """Stem of an image file from its origin URI: decoded base name up to its first dot."""
    return file_stem(decode_name(base_name(origin)))
