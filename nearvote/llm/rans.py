"""A static range asymmetric numeral system for token ids, interleaved over many lanes.

One frequency table serves all blocks.  Token `i` of a block belongs to lane `i mod LANES`,
and each lane has a state of its own, so numpy codes a whole row of lanes at once.  The
lanes share one stream of 32-bit words.  States are kept at regular checkpoints, from
each of which decoding can begin.
"""

from __future__ import annotations

import json
import struct
import zlib

import numpy as np

LANES = 4096
SCALE_BITS = 20
LOW = np.uint64(1 << 31)  # states stay in [2^31, 2^63)
WORD = np.uint64(32)
#: Rows of lanes between two checkpoints.
CHECKPOINT_ROWS = 256
MAGIC = b"RANSTOK1"


class Table:
    """Frequencies of ids, scaled to sum to 2^20 with at least 1 for each id that occurs."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        self.ids, counts = np.asarray(ids, "<u4")[order], np.asarray(counts, float)[order]
        size = 1 << SCALE_BITS
        if len(self.ids) > size:
            raise ValueError(f"more than {size} different ids")
        spare = size - len(self.ids)
        share = np.cumsum(counts) / counts.sum() if len(counts) else counts
        ends = np.arange(1, len(counts) + 1) + np.floor(share * spare + 0.5).astype(np.int64)
        self.start = np.concatenate([[0], ends[:-1]]).astype(np.uint64) if len(counts) else np.empty(0, np.uint64)
        self.freq = ends.astype(np.uint64) - self.start
        self.place = np.zeros(int(self.ids[-1]) + 1 if len(self.ids) else 0, np.uint32)
        self.place[self.ids] = np.arange(len(self.ids))
        self.symbol = np.repeat(np.arange(len(self.ids), dtype=np.uint32), self.freq.astype(np.int64))


def encode(ids: np.ndarray, table: Table) -> bytes:
    """One self-contained block: header, checkpoint states and words."""
    symbols = table.place[ids]
    freq, start = table.freq[symbols], table.start[symbols]
    state = np.full(LANES, LOW, np.uint64)
    rows = -(-len(ids) // LANES)
    words, states, left = [], [], []
    written = 0
    for row in range(rows - 1, -1, -1):
        f, c = freq[row * LANES:(row + 1) * LANES], start[row * LANES:(row + 1) * LANES]
        x = state[:len(f)]
        full = np.flatnonzero((x >> np.uint64(63 - SCALE_BITS)) >= f)
        out = x[full]
        words.append(out.astype("<u4"))
        written += len(out)
        x[full] = out >> WORD
        q = x // f
        x[:] = (q << np.uint64(SCALE_BITS)) + (x - q * f) + c
        if row % CHECKPOINT_ROWS == 0:
            states.append(state.astype("<u8").tobytes())
            left.append(written)
    body = b"".join(states[::-1]) + b"".join(w.tobytes() for w in words[::-1])
    head = {"tokens": len(ids), "words": [written - n for n in left[::-1]], "crc32": zlib.crc32(body)}
    header = json.dumps(head).encode()
    return MAGIC + struct.pack("<IQ", len(header), len(body)) + header + body


class Block:
    """An encoded block, of which each stretch between checkpoints can be decoded alone."""

    def __init__(self, data: bytes):
        size, length = struct.unpack_from("<IQ", data, len(MAGIC))
        at = len(MAGIC) + 12
        if data[:len(MAGIC)] != MAGIC or len(data) != at + size + length:
            raise ValueError("not a whole block of encoded ids")
        head = json.loads(data[at:at + size])
        body = memoryview(data)[at + size:]
        if zlib.crc32(body) != head["crc32"]:
            raise ValueError("the checksum of a block of encoded ids is wrong")
        self.tokens, self.first_word = head["tokens"], head["words"]
        n = len(self.first_word) * LANES
        self.states = np.frombuffer(body, "<u8", n).reshape(-1, LANES)
        self.words = np.frombuffer(body, "<u4", offset=8 * n)

    def decode_from(self, checkpoint: int, table: Table) -> np.ndarray:
        """The ids between a checkpoint and the next."""
        state, at = self.states[checkpoint].copy(), self.first_word[checkpoint]
        begin = checkpoint * CHECKPOINT_ROWS * LANES
        out = np.empty(min(self.tokens - begin, CHECKPOINT_ROWS * LANES), np.uint32)
        for i in range(0, len(out), LANES):
            x = state[:min(LANES, len(out) - i)]
            slot = x & np.uint64((1 << SCALE_BITS) - 1)
            s = table.symbol[slot]
            out[i:i + LANES] = s
            x[:] = table.freq[s] * (x >> np.uint64(SCALE_BITS)) + slot - table.start[s]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << WORD) | self.words[at:at + len(low)]
            at += len(low)
        return table.ids[out]

    def decode(self, table: Table) -> np.ndarray:
        parts = [self.decode_from(k, table) for k in range(len(self.first_word))]
        return np.concatenate([np.empty(0, "<u4"), *parts])
