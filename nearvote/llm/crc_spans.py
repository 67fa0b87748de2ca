"""CRC-32 of many spans of a byte array at once.

CRC-32 is linear over XOR, so a span's checksum is the XOR of what each byte adds, given
how many bytes follow it, and of a constant for the span's length.  Both come from tables.
"""

from __future__ import annotations

import zlib

import numpy as np

POLYNOMIAL = np.uint32(0xEDB88320)  # CRC-32 with its bits reversed
ALL_ONES = np.uint32(0xFFFFFFFF)
#: Bytes that the position table covers.  Longer spans are folded from blocks of this size.
BLOCK = 64
#: Spans looked up at once, which bounds the memory for positions.
AT_ONCE = 1 << 15


def position_table(length: int) -> np.ndarray:
    """Row `d`, column `b`: what byte `b` adds to a checksum when `d` bytes follow it."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> 1) ^ np.where(one & 1, POLYNOMIAL, np.uint32(0))
    rows = [one]
    while len(rows) < length:
        rows.append((rows[-1] >> 8) ^ one[rows[-1] & 255])
    return np.array(rows)


POSITIONS = position_table(BLOCK)
FLAT_POSITIONS = POSITIONS.ravel()
#: The checksum of so many zero bytes.
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def shifted(table: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Each 32-bit state after as many zero bytes as `table` (a row for each byte of a state) stands for."""
    return table[0][state & 255] ^ table[1][state >> 8 & 255] ^ table[2][state >> 16 & 255] ^ table[3][state >> 24]


def _added(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The XOR of what the bytes of each span of 1 to `BLOCK` bytes add."""
    out = np.empty(len(sizes), np.uint32)
    for at in range(0, len(sizes), AT_ONCE):
        size = sizes[at:at + AT_ONCE]
        stops = np.cumsum(size)
        place = np.arange(stops[-1])
        left = np.repeat(stops - 1, size) - place
        value = data[place + np.repeat(begins[at:at + AT_ONCE] - (stops - size), size)]
        out[at:at + AT_ONCE] = np.bitwise_xor.reduceat(FLAT_POSITIONS[(left << 8) | value], stops - size)
    return out


def long_crc32(data: np.ndarray) -> int:
    """The checksum of one long span: its blocks are folded in pairs, then pairs of pairs, and so on."""
    first = (len(data) - 1) % BLOCK + 1
    edges = np.append(0, np.arange(first, len(data) + 1, BLOCK))
    states = _added(data, edges[:-1], np.diff(edges))
    states[0] ^= LENGTHS[first] ^ ALL_ONES
    table = POSITIONS[BLOCK - 4:][::-1]
    while len(states) > 1:
        if len(states) % 2:
            states = np.append(np.uint32(0), states)
        states = shifted(table, states[::2]) ^ states[1::2]
        table = shifted(table, table)
    return int(states[0] ^ ALL_ONES)


def crc32_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of `data[begin:end]` for each pair; `data` holds bytes and no span is empty."""
    sizes = ends - begins
    out = np.empty(len(sizes), np.uint32)
    short = sizes <= BLOCK
    out[short] = _added(data, begins[short], sizes[short]) ^ LENGTHS[sizes[short]]
    for i in np.flatnonzero(~short).tolist():
        out[i] = long_crc32(data[begins[i]:ends[i]])
    return out
