"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor).

Values are delta-encoded, and each delta is split into a binary remainder and a unary quotient.
For n random values below U this takes about log2(U / n) + 1.5 bits per value, close to the theoretical minimum.
All remainders are stored before all quotients so that decoding can be vectorized.
"""

import math
import struct

import numpy as np

# Value count and remainder bit width.
_HEADER = struct.Struct("<IB")


def encode(values: np.ndarray) -> bytes:
    """Encode non-negative 64-bit integers sorted in ascending order. Duplicates are allowed."""
    if not len(values):
        return _HEADER.pack(0, 0)
    deltas = np.diff(values.astype("<i8"), prepend=0)
    bit_width = round(math.log2(max(math.log(2) * int(values[-1]) / len(values), 1)))
    remainders = np.unpackbits(
        deltas.view(np.uint8).reshape(-1, 8), axis=1, count=bit_width, bitorder="little"
    )
    stop_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return (
        _HEADER.pack(len(values), bit_width)
        + np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of ``encode`` back into the original values."""
    count, bit_width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    padded = np.zeros((count, 64), np.uint8)
    padded[:, :bit_width] = bits[: count * bit_width].reshape(count, bit_width)
    remainders = np.packbits(padded, bitorder="little").view("<i8")
    cumulative_quotients = np.flatnonzero(
        bits[count * bit_width :].view(bool)
    ) - np.arange(count)
    return (cumulative_quotients << bit_width) + np.cumsum(remainders)
