"""NumPy and Arrow helpers for processing batches of text and numbers within a task."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A run of letters, digits and non-ASCII characters.
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else 0x20 for byte in range(256)
).lower()

# An odd hash multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values so that their sums make good hashes."""
    for _ in range(3):
        values = (values ^ values >> np.uint64(32)) * GOLDEN_RATIO + GOLDEN_RATIO
    return values


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of about ``max_bytes`` each. A longer text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets, treating nulls as empty strings."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 bytes and offsets."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def tokenize_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order, with ASCII letters lowercased, and each text's word count."""
    data, offsets = to_utf8_buffers(texts)
    token_lists = pc.ascii_split_whitespace(
        from_utf8_buffers(data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), offsets)
    )
    words = token_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(token_lists).filter(non_empty).to_numpy()
    return words.filter(non_empty).dictionary_encode(), np.bincount(
        text_indices, minlength=len(texts)
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalize each text to its words joined by single spaces, with ASCII letters lowercased."""
    data, offsets = to_utf8_buffers(texts)
    data = np.frombuffer(data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8)
    keep_mask = data != 0x20
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    collapsed = from_utf8_buffers(
        data[keep_mask], offsets - np.flatnonzero(~keep_mask).searchsorted(offsets)
    )
    return pc.ascii_trim(collapsed, " ").cast(pa.string())
