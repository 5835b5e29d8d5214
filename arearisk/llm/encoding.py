"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file.

A byte-level tokenizer never merges across a word boundary. Texts are therefore split at those
boundaries, and only pieces missing from the task's cache are tokenized. This gives the same ids as
encoding whole texts, at a fraction of the cost. Other tokenizer types fall back to whole texts.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from arearisk.llm.arrays import (
    from_utf8_buffers,
    lengths_to_offsets,
    concat_ranges,
    mix_bits,
    to_utf8_buffers,
)

# Cache size limit. When full, the newer half is evicted, since pieces first seen later are rarer.
_CACHE_BYTES = 24 << 20
_PIECES_AT_ONCE, _PIECES_PER_CALL = 1 << 16, 256


def _supports_piecewise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether pieces can be encoded independently into tokens matching their exact bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(set(token.content).isdisjoint(" \n.,") for token in added_tokens)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _cuts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the split offsets: text boundaries, plus interior offsets that no token can span.

    Interior splits fall before a space or line feed that follows a printable character, after such
    a line feed if a letter comes next, and between a letter and a full stop or comma.
    """
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # Printable ASCII and two-byte characters from U+00C0 onwards are never whitespace.
    is_printable = (data > 0x20) & (data < 0x7F)
    is_printable[1:] |= data[:-1] >= 0xC3
    before_newline = is_printable[:-1] & (data[1:] == ord("\n"))
    before_space = is_printable[:-1] & (data[1:] == ord(" "))
    before_punctuation = is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = before_newline | before_space | before_punctuation
    is_boundary[2:-1] |= before_newline[:-1] & is_letter[2:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _PieceCache:
    """A cache of pieces and their token ids, stored in fixed-size arrays indexed by a hash table.

    Each hash maps to two slots. A hit requires a byte-for-byte match with the entry in one of them,
    so stale or overwritten slots are harmless. Entry 0 is the empty piece.
    """

    def __init__(self, size: int):
        self._data = np.zeros(size * 2 // 3, np.uint8)
        self._ids = np.zeros(size // 4, np.uint32)
        self._data_offsets = np.zeros(size // 16 + 2, np.int64)
        self._id_offsets = np.zeros(size // 16 + 2, np.int32)
        self._slots = np.zeros(size // 6 + 2, np.int32)
        self._count = 1

    def numbers_of(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's entry index, or 0 on a cache miss."""
        cached = from_utf8_buffers(self._data, self._data_offsets[: self._count + 1])
        slots = self._first_slots(pieces)
        indices = np.zeros(len(pieces), np.int32)
        for candidates in (self._slots[slots], self._slots[slots + 1]):
            candidates[candidates >= self._count] = 0
            is_match = pc.equal(cached.take(candidates), pieces).to_numpy(
                zero_copy_only=False
            )
            indices = np.where(is_match, candidates, indices)
        return indices

    def ids_of(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the given entries and the token count of each."""
        starts = self._id_offsets[indices]
        counts = self._id_offsets[indices + 1] - starts
        return self._ids[concat_ranges(starts, counts)], counts

    def add(self, pieces: pa.Array, ids: np.ndarray, id_offsets: np.ndarray) -> None:
        """Cache the pieces, evicting as needed. Skip them if they alone exceed the capacity."""
        stores = [
            (self._data, self._data_offsets, *to_utf8_buffers(pieces)),
            (self._ids, self._id_offsets, ids, id_offsets),
        ]

        def fits_after(count: int) -> bool:
            return all(
                count + len(pieces) < len(ends)
                and int(ends[count]) + len(values) <= len(buffer)
                for buffer, ends, values, _ in stores
            )

        if not fits_after(1):
            return
        while not fits_after(self._count):
            self._count //= 2
        start, self._count = self._count, self._count + len(pieces)
        for buffer, ends, values, offsets in stores:
            ends[start : self._count + 1] = ends[start] + offsets
            buffer[ends[start] : ends[self._count]] = values
        slots = self._first_slots(pieces)
        occupied = (self._slots[slots] > 0) & (self._slots[slots] < start)
        self._slots[slots + occupied] = np.arange(start, self._count)

    def _first_slots(self, pieces: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_buffers(pieces)
        words = np.ndarray(
            len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
        )
        lengths = np.diff(offsets)
        read_bytes = np.minimum(lengths, 8)
        unused_bits = (64 - 8 * read_bytes).astype(np.uint64)
        head = words[offsets[:-1]] << unused_bits
        tail = words[offsets[1:] - read_bytes] << unused_bits
        hashes = mix_bits(mix_bits(head + lengths.astype(np.uint64)) + tail)
        return (hashes % np.uint64(len(self._slots) - 1)).astype(np.intp)


class CachingEncoder:
    """A per-task tokenizer that caches the token ids of previously seen pieces."""

    def __init__(self, tokenizer_json: str, memory_bytes: int = _CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_piece = _supports_piecewise_encoding(self._tokenizer)
        self._memory = _PieceCache(memory_bytes)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. No special tokens are added."""
        if not self._by_piece:
            ids = [self._ids_of(text or "") for text in texts.to_pylist()]
            return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
                [*map(len, ids)]
            )
        data, text_offsets = to_utf8_buffers(texts)
        piece_offsets = _cuts(data, text_offsets)
        pieces = from_utf8_buffers(data, piece_offsets)
        ids = [np.zeros(0, np.uint32)]
        counts = np.zeros(len(pieces), np.int32)
        for start in range(0, len(pieces), _PIECES_AT_ONCE):
            chunk = slice(start, start + _PIECES_AT_ONCE)
            chunk_ids, counts[chunk] = self._encode_pieces(pieces[chunk])
            ids.append(chunk_ids)
        return (
            np.concatenate(ids),
            lengths_to_offsets(counts)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _ids_of(self, text: str | list[str]) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )[0].ids

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-piece token counts, caching any new pieces."""
        dict_array = pieces.dictionary_encode()
        cache_indices = self._memory.numbers_of(dict_array.dictionary)
        (cached_ids, counts), is_miss = (
            self._memory.ids_of(cache_indices),
            cache_indices == 0,
        )
        misses = dict_array.dictionary.filter(is_miss)
        batches = (
            misses[i : i + _PIECES_PER_CALL]
            for i in range(0, len(misses), _PIECES_PER_CALL)
        )
        encoded = (self._ids_of(batch.to_pylist()) for batch in batches)
        new_ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[new_ids]), to_utf8_buffers(misses)[1]
        )
        self._memory.add(misses, new_ids, offsets)
        starts = lengths_to_offsets(counts)[:-1]
        codes = dict_array.indices.to_numpy()
        starts[is_miss], counts[is_miss] = len(cached_ids) + offsets[:-1], np.diff(
            offsets
        )
        counts = counts[codes]
        return (
            np.concatenate([cached_ids, new_ids])[concat_ranges(starts[codes], counts)],
            counts,
        )
