"""Static range asymmetric numeral system for arrays of token ids.

A block spreads its ids over interleaved lanes, each with a state of its own,
so encoding and decoding work on whole arrays. One frequency table serves all
blocks of a segment. Every block holds checkpoints, from which decoding can
begin, and a checksum.

Block layout, little-endian: count, lanes and checkpoint distance in steps
(three unsigned 64-bit values), number of words (the same), the word position
of each checkpoint, the lane states of each checkpoint, the 32-bit words, and
the crc32 of all before it.
"""

from __future__ import annotations

import zlib

import numpy as np

SCALE_BITS = 20
LANES = 1024
CHECKPOINT_STEPS = 256

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(SCALE_BITS)


def scaled_frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and their shares of 2**SCALE_BITS, each at least 1.

    Ids are places in a vocabulary, so an array as long as the largest id is small.
    """
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    shares = np.maximum(1, counts * (1 << SCALE_BITS) // max(1, len(ids)))
    order = np.argsort(-shares, kind="stable")
    while len(shares) and (rest := (1 << SCALE_BITS) - int(shares.sum())):
        if rest > 0:
            shares[order[0]] += rest
        else:
            large = order[shares[order] > 1][: -rest]
            shares[large] -= 1
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def encode_block(ids: np.ndarray, symbols: np.ndarray, shares: np.ndarray) -> bytes:
    """Encode ids, all of which must be among ``symbols``."""
    n = len(ids)
    lanes = max(1, min(LANES, n >> 8))
    table = np.zeros((2, int(symbols[-1]) + 1 if len(symbols) else 1), np.uint64)
    table[:, symbols] = shares, np.cumsum(shares, dtype=np.uint64) - shares
    share, low = table[0][ids], table[1][ids]
    state = np.full(lanes, _LOW, np.uint64)
    words, states = [], []
    steps = -(-n // lanes)
    for step in range(steps - 1, -1, -1):
        f, c = share[step * lanes : (step + 1) * lanes], low[step * lanes : (step + 1) * lanes]
        x = state[: len(f)]
        over = x >= f << np.uint64(63 - SCALE_BITS)
        words.append(x[over].astype("<u4"))
        x = np.where(over, x >> _WORD, x)
        whole = x // f
        state[: len(f)] = (whole << _BITS) + (x - whole * f) + c
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
    words.reverse()
    at = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype("<u8")
    body = b"".join(
        [
            np.array([n, lanes, CHECKPOINT_STEPS, at[-1]], "<u8").tobytes(),
            at[:-1:CHECKPOINT_STEPS].tobytes(),
            *[s.astype("<u8").tobytes() for s in reversed(states)],
            *[w.tobytes() for w in words],
        ]
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


class Decoder:
    """Decodes the blocks of one segment, from its frequency table."""

    def __init__(self, symbols: np.ndarray, shares: np.ndarray):
        self.symbols, self.shares = symbols, shares.astype(np.uint64)
        self.low = np.cumsum(self.shares) - self.shares
        self.slots = np.repeat(np.arange(len(symbols), dtype=np.uint32), shares)

    def decode(self, block: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids from ``first`` up to ``last`` (all by default), read from the nearest checkpoint on."""
        if zlib.crc32(block[:-4]) != int.from_bytes(block[-4:], "little"):
            raise ValueError("a token block is damaged: its checksum doesn't match")
        n, lanes, distance, n_words = (int(x) for x in np.frombuffer(block, "<u8", 4))
        last = n if last is None else min(last, n)
        if first >= last:
            return np.zeros(0, np.uint32)
        points = -(-(-(-n // lanes)) // distance)
        positions = np.frombuffer(block, "<u8", points, 32)
        states = np.frombuffer(block, "<u8", points * lanes, 32 + 8 * points).reshape(points, lanes)
        words = np.frombuffer(block, "<u4", n_words, 32 + 8 * points * (1 + lanes)).astype(np.uint64)
        point = first // lanes // distance
        at, state, out = int(positions[point]), states[point].astype(np.uint64), []
        mask = np.uint64((1 << SCALE_BITS) - 1)
        begin = point * distance
        for step in range(begin, -(-last // lanes)):
            x = state[: n - step * lanes]
            slot = x & mask
            index = self.slots[slot]
            out.append(index)
            x = self.shares[index] * (x >> _BITS) + slot - self.low[index]
            under = np.flatnonzero(x < _LOW)
            x[under] = (x[under] << _WORD) | words[at : at + len(under)]
            at += len(under)
            state[: len(x)] = x
        return self.symbols[np.concatenate(out)[first - begin * lanes : last - begin * lanes]]
