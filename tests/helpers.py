"""Builders of small input tables for tests."""

from __future__ import annotations

import datetime
from collections import Counter

T0 = datetime.datetime(2026, 3, 2, 12, 0, 0)


def train_lines(spark, rows):
    """rows: (file_name, value) pairs -> train_bitmaps layout."""
    data = [(i + 1, name, 1, value) for i, (name, value) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id bigint, file_name string, line_no int, value string")


def query_lines(spark, rows):
    """rows: (file_name, value[, minutes after T0]) -> query_bitmaps layout."""
    data = []
    for i, r in enumerate(rows):
        name, value = r[0], r[1]
        ts = T0 + datetime.timedelta(minutes=r[2] if len(r) > 2 else 0)
        data.append((1000 + i, name, 1, value, ts, ts + datetime.timedelta(seconds=5)))
    return spark.createDataFrame(
        data, "line_id bigint, file_name string, line_no int, value string, written_at timestamp, arrived_at timestamp"
    )


def plain_vote(query, samples, k=20):
    """Winning label and votes by the definition, over (sample_id, line_id, digits)."""
    scored = [(sum((a - b) ** 2 for a, b in zip(query, v)), sid, i) for sid, i, v in samples]
    near = [(1 / (1 + d**0.5), sid[:1]) for d, sid, _ in sorted(scored)[:k]]
    votes = Counter(label for _, label in near)
    means = {x: round(sum(s for s, y in near if y == x) / n, 12) for x, n in votes.items()}
    return min(((-n, -means[x], x) for x, n in votes.items()), default=None)


def image_rows(spark, rows):
    """rows: (image_id, stem, minutes after T0, lines of 0/1 pixels or None if undecodable) -> image layout, in gray."""
    data = []
    for i, stem, minutes, lines in rows:
        pixels = bytearray(255 * int(c) for line in lines or [] for c in line)
        size = (len(lines), len(lines[0]), 1, 0) if lines else (-1, -1, -1, -1)
        data.append((i, f"file:/images/{stem}.png", T0 + datetime.timedelta(minutes=minutes), *size, pixels))
    return spark.createDataFrame(
        data, "image_id bigint, origin string, modified_at timestamp, height int, width int, n_channels int, mode int, data binary"
    )
