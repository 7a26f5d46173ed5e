"""Content-defined chunking: a passage gets the same chunk boundaries in every text that contains it."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np

# The gear hash (Xia et al., "FastCDC", 2016) sums a fixed random number per byte value, each shifted
# left by its distance from the current byte. A 32-bit hash therefore depends only on the last 32 bytes.
_WINDOW_BYTES = 32
_GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(4 * 256), "<u4")


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Return the hash of the window ending at each byte. Doubling the window five times avoids a per-byte loop."""
    hashes, width = _GEAR_TABLE.take(data), 1
    while width < _WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def split_chunks(text: bytes, mean_bytes: int) -> list[bytes]:
    """Split UTF-8 text at character boundaries where the rolling hash is at most a threshold, even mid-word.

    Candidates too close to the previous one are skipped to avoid tiny chunks in repetitive text.
    The minimum gap is one hash window or half of `mean_bytes`, whichever is smaller.
    """
    data = np.frombuffer(text, np.uint8)
    candidates = np.flatnonzero(rolling_hashes(data) <= 0xFFFFFFFF // mean_bytes)
    candidates = candidates[data[candidates] & 0xC0 != 0x80].tolist()
    boundaries = [
        offset
        for prev_offset, offset in pairwise([0, *candidates])
        if offset - prev_offset >= min(_WINDOW_BYTES, mean_bytes // 2)
    ]
    return [text[start:end] for start, end in pairwise([0, *boundaries, len(text)])]


def chunk_name(chunk: bytes) -> bytes:
    """Return a 128-bit content hash of the chunk."""
    return hashlib.sha256(chunk).digest()[:16]
