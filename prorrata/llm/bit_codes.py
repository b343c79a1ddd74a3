"""Compact encodings for sorted integers: Golomb for transfer, Elias-Fano for random access."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

# Both encodings start with the value count and the number of low bits stored uncompressed.
HEADER = struct.Struct("<IB")
# Sampling interval for set-bit positions in the upper bit vector. Costs 0.25 bits per value.
SELECT_STEP = 128


def golomb_encode(values: np.ndarray) -> bytes:
    """Encode the gaps between ascending non-negative values, using a power-of-two divisor.

    All remainders are stored first, followed by the unary quotients, so decoding can be vectorized.
    """
    gaps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    width = _low_bit_width(values)
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    set_bits = np.cumsum(quotients + 1) - 1
    return (
        HEADER.pack(len(values), width)
        + _pack_low_bits(gaps, width)
        + _pack_bitmap(set_bits)
    )


def golomb_decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `golomb_encode` into the original values."""
    count, width, low, rest = _parse_encoded(encoded)
    quotients = np.diff(_find_set_bits(rest), prepend=-1) - 1
    remainders = _unpack_low_bits(low, width, 0, count)
    return np.cumsum(quotients.astype(np.uint64) << np.uint64(width) | remainders)


@dataclass(frozen=True)
class EliasFano:
    """Random-access encoding of `count` sorted values up to u, about 2 + log2(u / count) bits each.

    The byte layout is the header, the `width` low bits of each value, the select samples as 32-bit
    integers, and a bit vector in which the value at index i sets bit `(value >> width) + i`.
    """

    count: int
    width: int
    low: np.ndarray
    samples: np.ndarray
    high: np.ndarray

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = values.astype(np.uint64)
        width = _low_bit_width(values)
        set_bits = (values >> np.uint64(width)).astype(np.int64) + np.arange(
            len(values)
        )
        samples = set_bits[::SELECT_STEP].astype("<u4").tobytes()
        header = HEADER.pack(len(values), width)
        return header + _pack_low_bits(values, width) + samples + _pack_bitmap(set_bits)

    @classmethod
    def open(cls, encoded: bytes) -> EliasFano:
        count, width, low, rest = _parse_encoded(encoded)
        sample_bytes = 4 * -(-count // SELECT_STEP)
        return cls(
            count, width, low, rest[:sample_bytes].view("<u4"), rest[sample_bytes:]
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices [start, stop), reading only between the enclosing samples."""
        if start >= stop:
            return np.zeros(0, np.uint64)
        start_sample = start // SELECT_STEP
        end_sample = -(-stop // SELECT_STEP)
        first_bit = int(self.samples[start_sample])
        end_byte = (
            int(self.samples[end_sample]) // 8 + 1
            if end_sample < len(self.samples)
            else None
        )
        set_bits = (
            _find_set_bits(self.high[first_bit // 8 : end_byte]) + first_bit // 8 * 8
        )
        set_bits = set_bits[set_bits >= first_bit][start % SELECT_STEP :][
            : stop - start
        ]
        upper = (set_bits - np.arange(start, stop)).astype(np.uint64)
        return upper << np.uint64(self.width) | _unpack_low_bits(
            self.low, self.width, start, stop
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self.count:
            raise IndexError(index)
        return int(self.select(index, index + 1)[0])


def _low_bit_width(values: np.ndarray) -> int:
    """Return the base-2 logarithm of the mean gap, rounded down."""
    return (
        max((int(values[-1]) // len(values)).bit_length() - 1, 0) if len(values) else 0
    )


def _parse_encoded(encoded: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    count, width = HEADER.unpack_from(encoded)
    body = np.frombuffer(encoded, np.uint8, offset=HEADER.size)
    low_bytes = -(-count * width // 8)
    return count, width, body[:low_bytes], body[low_bytes:]


def _pack_low_bits(values: np.ndarray, width: int) -> bytes:
    bits = np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def _unpack_low_bits(low: np.ndarray, width: int, start: int, stop: int) -> np.ndarray:
    first_bit, end_bit = start * width, stop * width
    unpacked = np.unpackbits(low[first_bit // 8 : -(-end_bit // 8)], bitorder="little")
    bits = np.zeros((stop - start, 64), np.uint8)
    bits[:, :width] = unpacked[first_bit % 8 :][: end_bit - first_bit].reshape(
        stop - start, width
    )
    return np.packbits(bits, bitorder="little").view("<u8")


def _pack_bitmap(positions: np.ndarray) -> bytes:
    bits = np.zeros(positions.max(initial=-1) + 1, np.uint8)
    bits[positions] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _find_set_bits(packed: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))
