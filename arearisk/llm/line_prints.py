"""Compute two SimHash fingerprints per line, using the same method for all line lengths.

In SimHash, each feature contributes a fixed random weight to each bit, and the bit is the sign of
the sum (Charikar, STOC 2002). The more features two lines share, the more bits match.

The first fingerprint uses distinct byte shingles as features; counting repeats would make all
markup-heavy lines look similar. Shingles are robust to inserted, deleted or reordered words, but
typos throughout a line change most of them. The second uses single bytes, with weights that vary
smoothly by position, so a typo affects only one feature and a small shift has little effect. These
weights sum to zero over the line, so a language's letter frequencies do not make all of its lines
look similar.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arearisk.llm.arrays import GOLDEN_RATIO, run_start_mask, mix_bits, to_utf8_buffers

KINDS, BITS = 2, 512

_SHINGLE_BYTES = 6
_SHINGLE_BUCKET_BITS = 9
_BYTE_CLASSES, _STRETCHES, _WAVES = 32, 32, 8


def _build_projection_matrix(features: int, kind: int) -> np.ndarray:
    hashes = mix_bits(np.arange(kind, KINDS * features * BITS, KINDS, dtype=np.uint64))
    return (np.bitwise_count(hashes).astype(np.float32) - 32).reshape(features, BITS)


def _shingle_histograms(lines: pa.Array) -> np.ndarray:
    """Count each line's distinct shingles per hash bucket. Lines are zero-padded at both ends."""
    data, offsets = to_utf8_buffers(
        pc.binary_replace_slice(lines, 0, 0, bytes(_SHINGLE_BYTES - 1))
    )
    shingles = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    hashes = shingles & np.uint64(256**_SHINGLE_BYTES - 1)
    hashes *= GOLDEN_RATIO
    hashes >>= np.uint64(32)
    hashes = hashes.astype(np.uint32)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = run_start_mask(hashes)
    num_bins = len(lines) << _SHINGLE_BUCKET_BITS
    is_distinct[offsets[:-1]] = True
    hashes >>= 32 - _SHINGLE_BUCKET_BITS
    hashes += np.arange(0, num_bins, 1 << _SHINGLE_BUCKET_BITS, np.uint32).repeat(
        np.diff(offsets)
    )
    return (
        np.bincount(hashes[is_distinct], minlength=num_bins)
        .astype(np.float32)
        .reshape(len(lines), -1)
    )


def _byte_histograms(lines: pa.Array) -> np.ndarray:
    """Count bytes per line, byte class and line segment, binning each byte by its midpoint."""
    data, offsets = to_utf8_buffers(lines)
    lengths = np.diff(offsets)[:, None]
    segments = np.arange(_STRETCHES + 1)
    starts = lengths * segments // _STRETCHES
    starts += (starts + 0.5) * (_STRETCHES / lengths) < segments
    bins_per_line = _BYTE_CLASSES * _STRETCHES
    bin_indices = (
        bins_per_line * np.arange(len(lines))[:, None] + segments[:-1]
    ).ravel()
    bin_indices = bin_indices.repeat(np.diff(starts).ravel())
    bin_indices += (data & _BYTE_CLASSES - 1) * np.uint16(_STRETCHES)
    counts = np.bincount(bin_indices, minlength=len(lines) * bins_per_line)
    return counts.astype(np.float32).reshape(-1, _STRETCHES)


class LineFingerprinter:
    """Holds the SimHash projection weights. They are integer-valued, so sums are order-independent."""

    def __init__(self):
        midpoints = (np.arange(_STRETCHES) + 0.5) / _STRETCHES
        cosine_basis = np.cos(np.pi * np.outer(midpoints, np.arange(1, _WAVES + 1)))
        self._waves = np.rint(8 * cosine_basis).astype(np.float32)
        self._shingle_votes = _build_projection_matrix(1 << _SHINGLE_BUCKET_BITS - 1, 0)
        self._wave_votes = _build_projection_matrix(_BYTE_CLASSES * _WAVES, 1)

    def fingerprints(self, lines: pa.Array) -> np.ndarray:
        """Return both fingerprints of each line as 64-bit words. Lines must be non-empty."""
        shingle_counts = _shingle_histograms(lines)
        shingle_scores = (
            shingle_counts[:, ::2] - shingle_counts[:, 1::2]
        ) @ self._shingle_votes
        positional_scores = (_byte_histograms(lines) @ self._waves).reshape(
            len(lines), -1
        ) @ self._wave_votes
        signs = np.stack([shingle_scores > 0, positional_scores > 0], axis=1)
        return np.packbits(signs, axis=2).view(np.int64)
