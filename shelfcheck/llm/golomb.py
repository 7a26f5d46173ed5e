"""Golomb-Rice coding of sorted integers, using a power-of-two divisor (Golomb, 1966; Rice, 1979).

The deltas between n random values below U take about log2(U / n) + 1.5 bits each. All remainders
are stored first, followed by all unary quotients, so that encoding and decoding can be vectorised.
"""

from __future__ import annotations

from struct import Struct

import numpy as np

# Value count and remainder bit width.
_HEADER = Struct("<IB")


def encode(values: np.ndarray) -> bytes:
    """Encode ascending integers in the range 0 to 2**63 - 1."""
    deltas = np.diff(values.astype(np.int64), prepend=0)
    bit_width = (
        max(int(values[-1] // len(values)).bit_length() - 1, 0) if len(values) else 0
    )
    remainders = np.unpackbits(
        deltas.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1
    )[:, 64 - bit_width :]
    unary_ends = np.cumsum((deltas >> bit_width) + 1)
    quotients = np.zeros(unary_ends.max(initial=0), np.uint8)
    quotients[unary_ends - 1] = 1
    return (
        _HEADER.pack(len(values), bit_width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    count, bit_width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    remainders = np.zeros((count, 64), np.uint8)
    remainders[:, 64 - bit_width :] = bits[: count * bit_width].reshape(
        count, bit_width
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum(quotients << bit_width | np.packbits(remainders).view(">i8"))
