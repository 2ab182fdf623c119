"""Range asymmetric numeral system over token ids, with many interleaved lanes.

Token ``t`` of a block belongs to lane ``t % lanes``; all lanes advance one token
per step, as one array operation. Blocks share a frequency table, but each is
encoded on its own: its starting states are the checkpoint from which it can be
decoded without the others, and a CRC-32 of its ids guards it.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Bits of the table's total, and the smallest state of a lane; states give up 32 bits at a time.
SCALE, LOW = 20, np.uint64(1 << 31)
_WORD = np.uint64(32)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their shares of ``2**SCALE``, at least 1 each."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > 1 << SCALE:
        raise ValueError(f"more than {1 << SCALE} distinct ids")
    if not len(symbols):
        return symbols.astype(np.uint32), counts.astype(np.uint32)
    free = (1 << SCALE) - len(symbols)
    shares = 1 + (counts * (free / counts.sum())).astype(np.int64)
    shares[np.argmax(counts)] += (1 << SCALE) - shares.sum()
    return symbols.astype(np.uint32), shares.astype(np.uint32)


def encode_block(ids: np.ndarray, symbols: np.ndarray, shares: np.ndarray, lanes: int) -> tuple[bytes, bytes, int]:
    """Checkpoint (a state for each lane), payload and checksum of a block."""
    place = np.zeros(int(symbols[-1]) + 1 if len(symbols) else 0, np.uint32)
    place[symbols] = np.arange(len(symbols))
    at = place[ids]
    f = shares[at].astype(np.uint64)
    start = (np.cumsum(shares, dtype=np.uint64) - shares)[at]
    state, words, scale = np.full(lanes, LOW), [], np.uint64(SCALE)
    for begin in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
        share = f[begin:begin + lanes]
        x = state[:len(share)]
        full = x >= share << np.uint64(31 - SCALE + 32)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        quotient = x // share
        state[:len(share)] = (quotient << scale) + (x - quotient * share) + start[begin:begin + lanes]
    payload = np.concatenate(words[::-1]) if words else np.empty(0, np.uint32)
    return state.astype("<u8").tobytes(), payload.astype("<u4").tobytes(), zlib.crc32(ids.astype("<u4").tobytes())


class BlockDecoder:
    """Decodes the blocks that share one frequency table."""

    def __init__(self, symbols: np.ndarray, shares: np.ndarray):
        self.symbols, self.shares = symbols, shares.astype(np.uint64)
        self.starts = np.cumsum(self.shares) - self.shares
        self.slots = np.repeat(np.arange(len(symbols), dtype=np.uint32), shares)

    def decode(self, checkpoint: bytes, payload: bytes, size: int, checksum: int) -> np.ndarray:
        state = np.frombuffer(checkpoint, "<u8").copy()
        words, taken, lanes = np.frombuffer(payload, "<u4").astype(np.uint64), 0, len(state)
        out, mask, scale = np.empty(size, np.uint32), np.uint64((1 << SCALE) - 1), np.uint64(SCALE)
        for begin in range(0, size, lanes):
            x = state[:size - begin]
            slot = x & mask
            at = self.slots[slot]
            out[begin:begin + lanes] = at
            x = self.shares[at] * (x >> scale) + slot - self.starts[at]
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << _WORD) | words[taken:taken + len(low)]
            taken += len(low)
            state[:len(x)] = x
        ids = self.symbols[out] if size else out
        if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
            raise ValueError("a block of token ids is damaged: its checksum differs")
        return ids
