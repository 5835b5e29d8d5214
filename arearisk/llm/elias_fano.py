"""Elias-Fano encoding of sorted integers, with a sampled select index (Vigna, WSDM 2013).

The low bits of each value are stored verbatim. The high bits are stored as unary-coded gaps, so
the i-th set bit is at position i plus the i-th value's high part. This takes at most 2 + log2(last
/ count) bits per value, rounded up, and supports random access without decoding other values.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from arearisk.llm.task_files import read_fields

_HEADER_FORMAT = "<IIB"
_SAMPLE_INTERVAL = 256
_ONE = np.uint64(1)


def _pack_bits(bits: np.ndarray, words: int) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, 8 * words - len(packed))).view("<u8")


def _count_low_words(count: int, width: int) -> int:
    """Return the low-bit word count, padded so any value can be read from two adjacent words."""
    return count * width // 64 + 2


@dataclass(frozen=True)
class EliasFano:
    """``count`` values with ``width`` low bits each. ``samples`` index every 256th set high bit."""

    count: int
    width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode unsigned values sorted in ascending order. Duplicates are allowed."""
        values, count = values.astype(np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The values are not in ascending order")
        width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        lows = (values[:, None] >> np.arange(width, dtype=np.uint64)) & _ONE == 1
        positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        highs = np.bincount(positions) > 0
        return cls(
            count,
            width,
            _pack_bits(lows.ravel(), _count_low_words(count, width)),
            _pack_bits(highs, -(-len(highs) // 64)),
            positions[::_SAMPLE_INTERVAL].astype("<u4"),
        )

    def to_bytes(self) -> bytes:
        """Serialise the header, low words, high words and samples, all little-endian."""
        header = struct.pack(_HEADER_FORMAT, self.count, len(self.highs), self.width)
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialise the output of ``to_bytes`` from a stream."""
        count, high_words, width = read_fields(stream, _HEADER_FORMAT)
        lows = np.frombuffer(stream.read(8 * _count_low_words(count, width)), "<u8")
        highs = np.frombuffer(stream.read(8 * high_words), "<u8")
        samples = np.frombuffer(stream.read(4 * -(-count // _SAMPLE_INTERVAL)), "<u4")
        return cls(count, width, lows, highs, samples)

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Return the position of each index's set high bit, scanning from the preceding sample."""
        sample = self.samples[indices // _SAMPLE_INTERVAL].astype(np.int64)
        word_idx = sample >> 6
        bit_offset = (sample & 63).astype(np.uint64)
        skip = indices % _SAMPLE_INTERVAL
        word = self.highs[word_idx] >> bit_offset << bit_offset
        active = np.arange(len(indices))
        while len(active := active[np.bitwise_count(word[active]) <= skip[active]]):
            skip[active] -= np.bitwise_count(word[active])
            word_idx[active] += 1
            word[active] = self.highs[word_idx[active]]
        bits = np.unpackbits(
            word.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
        return 64 * word_idx + (
            bits.cumsum(axis=1, dtype=np.uint8) <= skip[:, None]
        ).sum(axis=1)

    def __getitem__(self, indices) -> np.ndarray:
        """Return the values at the given zero-based indices."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"There are only {self.count} values")
        word_idx, shift = np.divmod(indices * self.width, 64)
        shift = shift.astype(np.uint64)
        width = np.uint64(self.width)
        low = (
            self.lows[word_idx] >> shift
            | self.lows[word_idx + 1] << (np.uint64(63) - shift) << _ONE
        )
        high = (self._select(indices) - indices).astype(np.uint64)
        return high << width | low & ((_ONE << width) - _ONE)
