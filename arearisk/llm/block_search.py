"""Find lines whose long fingerprints are close in Hamming distance, by joining on bit blocks.

By the pigeonhole principle, fingerprints that differ in fewer bits than there are blocks match on a
whole block. More distant ones are likely to match given enough blocks. A larger corpus needs longer
blocks to keep random collisions rare, and therefore more blocks to keep recall constant. The work
per line thus grows with roughly the 0.4th power of the line count.

Lines are first grouped into length bands, since only lines of similar length can match. A small
band forms a single tile. Spark partitions a larger one into tiles by joining on a few short blocks,
each of which replicates the band. A task then self-joins its tile on many longer blocks. It skips
pairs that are already connected and emits connected components, never the pairs themselves.

Tiles are processed in batches that hold about two copies of each line, regardless of corpus size. A
larger corpus takes more batches, so peak disk usage grows only linearly with the corpus.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from arearisk.llm.arrays import GOLDEN_RATIO, concat_ranges, run_start_mask
from arearisk.llm.hamming import assign_tiles, union_components
from arearisk.llm.line_prints import BITS, KINDS
from arearisk.runtime import batch_by_size

TILE_ROWS = 1 << 18

# Target fraction of matching bits, miss rate at that target, and minimum fraction for a pair to be
# verified. The target corresponds to a line with typos in a fifth of its characters.
_SOUGHT_AGREEMENT = 0.76
_MISSED = 0.03
_LEAST_AGREEMENT = 0.7
_TILE_RECALL = 0.8
_BUCKET_ROWS, _LEAST_BITS = 8, 8
_PAIRS_AT_ONCE = 1 << 16
_COMPARED_AT_ONCE = 1 << 12
# A bucket is skewed if any row in it is followed by more than this many rows of compatible length.
_MOST_PARTNERS = 128
_ROW_BITS = 21
# Rows that share a block are prefiltered by Hamming distance on one other word. A pair at the target
# agreement passes with the given probability, and extra blocks compensate for the lost recall.
_SCREEN_BITS_APART, _PASSES_SCREEN = 23, 0.98
# Block bits beyond this count split the tile into partitions that fit in the CPU cache.
_ROW_INDEX_BITS = 12
# Up to this many rows, comparing all pairs is cheaper than joining on blocks.
_PARTITION_BITS = 512
_LEAST_WAVE_ROWS = 1 << 20
# With at most this many positions left, generate their candidates at once instead of gap by gap.
_FEW_PLACES = 1024
_MOST_JUDGED_BITS = 22

_FINGERPRINT_WORDS = BITS // 64

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def min_match_lengths(lengths: np.ndarray, similarity_percent: int) -> np.ndarray:
    """Return, for each length, the minimum length of a line that can reach the given similarity."""
    return lengths - lengths * (100 - similarity_percent) // 100


def band_upper_bounds(similarity_percent: int) -> np.ndarray:
    """Return the maximum length of each band. Similar lines fall in the same or adjacent bands."""
    bounds = [1]
    while bounds[-1] < 2**31:
        bounds.append(
            bounds[-1] * 100 // min(similarity_percent, 80) + 1
            if similarity_percent > 0
            else 2**31
        )
    return np.array(bounds)


def _blocks(length: int, count: int, seed: int) -> np.ndarray:
    """Sample blocks of bit indices without replacement, reshuffling whenever the bits run out."""
    rng = np.random.default_rng(seed)
    blocks_per_permutation = BITS // max(length, 1)
    permutations = [
        rng.permutation(BITS)[: blocks_per_permutation * length]
        for _ in range(0, count, blocks_per_permutation)
    ]
    return np.concatenate(permutations)[: count * length].reshape(count, length)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take rows at indices known to be in bounds, using ``wrap`` because it is the fastest mode."""
    return values.take(indices, 0, mode="wrap")


def _run_ends(values: np.ndarray) -> np.ndarray:
    """Return, for each sorted value, the exclusive end index of its run of equal values."""
    bounds = np.flatnonzero(np.append(run_start_mask(values), True))
    return bounds[1:].repeat(np.diff(bounds))


def _unconnected_pairs(
    keys: np.ndarray, roots: np.ndarray, most: int
) -> Iterator[tuple]:
    """Pair each row with up to ``most`` later rows that have the same key and a different root."""
    packed = np.sort((keys << _ROW_BITS | roots) << _ROW_BITS | np.arange(len(keys)))
    rows = packed & (1 << _ROW_BITS) - 1
    starts = _run_ends(packed >> _ROW_BITS)
    counts = np.minimum(_run_ends(packed >> 2 * _ROW_BITS) - starts, most)
    paired_positions = np.flatnonzero(counts)
    batch_ids = np.cumsum(counts[paired_positions]) // _PAIRS_AT_ONCE
    for batch in np.split(paired_positions, np.flatnonzero(run_start_mask(batch_ids)))[
        1:
    ]:
        yield rows[batch].repeat(counts[batch]), rows[
            concat_ranges(starts[batch], counts[batch])
        ]


def _random_bit_mask(rng: np.random.Generator, width: int, num_bits: int) -> int:
    return sum(1 << bit for bit in rng.permutation(width)[:num_bits].tolist())


def _length_compatible_pairs(
    keys: np.ndarray,
    roots: np.ndarray,
    window_sizes: np.ndarray,
    most: int,
    prefilter_words: np.ndarray | None = None,
    names: np.ndarray | None = None,
) -> Iterator[tuple]:
    """Yield pairs of rows that share a key and are less than the shorter row's window size apart.

    Rows are sorted by length, so a row's candidates directly follow it in its bucket and no other
    pair is generated. Skewed buckets are handled by ``_unconnected_pairs``. In the other buckets,
    pairs whose ``prefilter_words`` differ in too many bits are dropped. ``names``, if given, maps
    each row to its index in ``roots``.
    """
    row_bits = len(keys).bit_length()
    packed = keys << row_bits
    packed |= np.arange(len(keys), dtype=keys.dtype)
    packed.sort()
    rows = (packed & (1 << row_bits) - 1).astype(np.intp)
    limits = packed + _take_unchecked(window_sizes, rows)
    if len(
        hot_positions := np.flatnonzero(
            packed[_MOST_PARTNERS + 1 :] < limits[: -_MOST_PARTNERS - 1]
        )
    ):
        bucket_lower_bounds = np.unique(packed[hot_positions] >> row_bits) << row_bits
        starts = packed.searchsorted(bucket_lower_bounds)
        ends = packed.searchsorted(bucket_lower_bounds | (1 << row_bits) - 1, "right")
        skewed_positions = concat_ranges(starts, ends - starts)
        skewed_rows, limits[skewed_positions] = rows[skewed_positions], 0
        skewed_roots = roots[skewed_rows if names is None else names[skewed_rows]]
        for pair in _unconnected_pairs(
            np.cumsum(run_start_mask(keys[skewed_rows])), skewed_roots, most
        ):
            left, right = (
                op(*map(skewed_rows.take, pair)) for op in (np.minimum, np.maximum)
            )
            in_range = right - left < window_sizes[left]
            yield left[in_range], right[in_range]
    prefilter_words = (
        np.zeros(len(keys), np.uint8)
        if prefilter_words is None
        else _take_unchecked(prefilter_words, rows)
    )
    for left, right in _coalesce_pair_batches(
        _filter_position_pairs(packed, limits, prefilter_words, most), _PAIRS_AT_ONCE
    ):
        yield _take_unchecked(rows, left), _take_unchecked(rows, right)


def _filter_position_pairs(
    values: np.ndarray, limits: np.ndarray, prefilter_words: np.ndarray, most: int
) -> Iterator[tuple]:
    """Pair each position with those up to ``most`` ahead that pass its limit and the prefilter.

    Whole arrays are compared while many positions have a candidate at the current gap. After that,
    only the positions that still have one are compared.
    """
    gap = 1
    while (
        5 * np.count_nonzero(is_candidate := values[gap:] < limits[:-gap]) > len(values)
        and gap <= most
    ):
        is_candidate &= (
            np.bitwise_count(prefilter_words[gap:] ^ prefilter_words[:-gap])
            <= _SCREEN_BITS_APART
        )
        (passed,) = is_candidate.nonzero()
        yield passed, passed + gap
        gap += 1
    (positions,) = is_candidate.nonzero()
    while len(positions) > _FEW_PLACES and gap <= most:
        distances = np.bitwise_count(
            _take_unchecked(prefilter_words[gap:], positions)
            ^ _take_unchecked(prefilter_words, positions)
        )
        passed = positions.compress(distances <= _SCREEN_BITS_APART)
        yield passed, passed + gap
        gap += 1
        positions = positions[:-1] if positions[-1] + gap == len(values) else positions
        positions = positions.compress(
            _take_unchecked(values[gap:], positions)
            < _take_unchecked(limits, positions)
        )
    if len(positions) and gap <= most:
        counts = (
            np.minimum(values.searchsorted(limits[positions]) - positions, most + 1)
            - gap
        )
        left = positions.repeat(counts)
        right = concat_ranges(positions + gap, counts)
        passed = (
            np.bitwise_count(
                _take_unchecked(prefilter_words, left)
                ^ _take_unchecked(prefilter_words, right)
            )
            <= _SCREEN_BITS_APART
        )
        yield left[passed], right[passed]


def _coalesce_pair_batches(pairs: Iterator[tuple], target_size: int) -> Iterator[tuple]:
    """Concatenate small batches of pairs into fewer, larger ones."""
    for batches in batch_by_size(pairs, target_size, lambda pair: len(pair[0])):
        yield (
            tuple(map(np.concatenate, zip(*batches, strict=True)))
            if batches[1:]
            else batches[0]
        )


def _filter_seen_pairs(pairs: Iterator[tuple], seen: np.ndarray) -> Iterator[tuple]:
    """Yield the pairs that are not in the ``seen`` hash table, and add them to it.

    A pair evicted by a hash collision may be yielded again, but a new pair is never dropped.
    """
    for left, right in _coalesce_pair_batches(pairs, _FEW_PLACES):
        pair_keys = np.sort(left << 32 | right)
        slots = pair_keys.view(np.uint64) * GOLDEN_RATIO >> 65 - len(seen).bit_length()
        new_keys = pair_keys[run_start_mask(pair_keys) & (seen[slots] != pair_keys)]
        seen[slots] = pair_keys
        yield new_keys >> 32, new_keys & (1 << 32) - 1


def _hamming_distances(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance between the fingerprints of each pair."""
    bit_counts = np.empty((len(left), _FINGERPRINT_WORDS), np.uint8)
    for start in range(0, len(left), _COMPARED_AT_ONCE):
        batch = slice(start, start + _COMPARED_AT_ONCE)
        diff_bits = _take_unchecked(words, left[batch])
        diff_bits ^= _take_unchecked(words, right[batch])
        np.bitwise_count(diff_bits, out=bit_counts[batch])
    return np.ascontiguousarray(bit_counts.T).sum(axis=0, dtype=np.uint16)


class _TilePartition:
    """A subset of a tile's rows. ``ends`` maps each tile row to the first row too long to match."""

    def __init__(
        self, rows: np.ndarray, words: np.ndarray, ends: np.ndarray, roots: np.ndarray
    ):
        self._rows, self._roots = rows, roots
        self.words = _take_unchecked(words, rows)
        ends = _take_unchecked(ends, rows)
        starts = np.flatnonzero(run_start_mask(ends))
        ends = rows.searchsorted(ends[starts]).repeat(np.diff(starts, append=len(rows)))
        self._reach = np.maximum(ends - np.arange(len(rows)), 0).astype(np.uint32)

    def close_pairs(
        self, keys: np.ndarray, most: int, prefilter_words: np.ndarray | None = None
    ) -> Iterator[tuple]:
        """Yield unconnected pairs with the same key and close fingerprints, as tile row indices."""
        for pair in _length_compatible_pairs(
            keys, self._roots, self._reach, most, prefilter_words, self._rows
        ):
            is_close = (
                _hamming_distances(self.words, *pair) < (1 - _LEAST_AGREEMENT) * BITS
            )
            if is_close.any():
                left, right = (self._rows.take(side[is_close]) for side in pair)
                is_unconnected = self._roots[left] != self._roots[right]
                yield left[is_unconnected], right[is_unconnected]


def _find_pairs_by_blocking(
    rows: np.ndarray,
    words: np.ndarray,
    make_partition: Callable,
    cuts: list[tuple],
    most: int,
) -> Iterator[tuple]:
    """Yield close pairs among rows that share a block. Keys reserve bits for the row index."""
    for byte_index, byte_mask, word_masks in cuts:
        partition_ids = words.view(np.uint8)[:, byte_index][rows] & byte_mask
        order = np.argsort(partition_ids, kind="stable")
        for partition_rows in np.split(
            rows[order], np.flatnonzero(run_start_mask(partition_ids[order]))[1:]
        ):
            partition = make_partition(partition_rows)
            column = partition.words[:, max(word_masks)].copy()
            keys = np.empty(len(partition_rows), np.uint64)
            for word_index, mask in word_masks.items():
                prefilter_words = column
                column = partition.words[:, word_index].copy()
                np.bitwise_and(column, mask, out=keys)
                keys *= GOLDEN_RATIO
                keys >>= 32 + len(partition_rows).bit_length()
                yield from partition.close_pairs(
                    keys.astype(np.uint32), most, prefilter_words
                )


@dataclass(frozen=True)
class BlockSearch:
    """Search parameters for a band: Spark (outer) and in-task (inner) block lengths, and tile size.

    Lines longer than ``longest`` belong to the next band and are only matched against shorter ones.
    """

    outer_bits: int
    inner_bits: int
    tile_rows: int
    longest: float = math.inf

    @classmethod
    def among(
        cls, num_lines: int, tile_rows: int = TILE_ROWS, longest: float = math.inf
    ) -> "BlockSearch":
        """Configure a search for this many distinct lines, unpartitioned below ``2 * tile_rows``."""
        if not 1 <= tile_rows <= TILE_ROWS:
            raise ValueError(f"A tile has between 1 and {TILE_ROWS} rows")
        outer_bits = (
            (num_lines // tile_rows).bit_length() if num_lines >= 2 * tile_rows else 0
        )
        inner_bits = ((num_lines >> outer_bits) // _BUCKET_ROWS).bit_length()
        return cls(outer_bits, max(inner_bits, _LEAST_BITS), tile_rows, longest)

    @property
    def tries(self) -> int:
        """Number of tile searches each fingerprint needs to reach the target miss rate."""
        recall_per_try = _TILE_RECALL * _SOUGHT_AGREEMENT**self.outer_bits
        return math.ceil(math.log(_MISSED, 1 - recall_per_try))

    def bucket(self, block_index: int) -> str:
        """Build SQL for a row's bucket key under one of the blocks that Spark joins on."""
        block = _blocks(self.outer_bits, self.tries, 0)[block_index]
        masks = np.packbits(np.isin(np.arange(BITS), block)).view(np.int64)
        masked_words = [
            f", fingerprint[{i}] & {mask}L" for i, mask in enumerate(masks) if mask
        ]
        return f"xxhash64(band, kind, {block_index}{''.join(masked_words)})"

    def _cuts(self, seed: int) -> list[tuple[int, int, dict[int, int]]]:
        """Return tile partitioning schemes as (byte index, byte mask, masks for all other words).

        The masked bits of the byte and those of one word together form a block.
        """
        rng = np.random.default_rng(seed)
        word_bits = min(self.inner_bits, _ROW_INDEX_BITS)
        partition_recall = 1 - (
            1 - _PASSES_SCREEN * _SOUGHT_AGREEMENT**word_bits
        ) ** (_FINGERPRINT_WORDS - 1)
        recall_per_cut = partition_recall * _SOUGHT_AGREEMENT ** (
            self.inner_bits - word_bits
        )
        miss_rate = (1 - _TILE_RECALL) ** (1 if self.outer_bits else self.tries)
        cuts = []
        for cut_index in range(math.ceil(math.log(miss_rate, 1 - recall_per_cut))):
            byte_offset, word_index = divmod(
                (seed + cut_index) % (BITS // 8), _FINGERPRINT_WORDS
            )
            word_masks = {
                i: _random_bit_mask(rng, 64, word_bits)
                for i in range(_FINGERPRINT_WORDS)
                if i != word_index
            }
            cuts.append(
                (
                    8 * word_index + byte_offset,
                    _random_bit_mask(rng, 8, self.inner_bits - word_bits),
                    word_masks,
                )
            )
        return cuts

    def roots(
        self,
        tile: pa.RecordBatch,
        similarity_percent: int,
        verify: PairPredicate | None = None,
    ) -> np.ndarray:
        """Return, for each row of a tile, the index of the first row in its connected component.

        Rows are linked if they share a block, their lengths allow the given similarity, their
        fingerprints of one kind are close, and ``verify``, if given, accepts them. If the tile has
        a ``cluster`` column of roots from an earlier search, small clusters are compared pairwise.
        """
        fingerprints = tile["fingerprint"].flatten().to_numpy().reshape(len(tile), -1)
        order = np.argsort(fingerprints[:, -1], kind="stable")
        lengths = fingerprints[order, -1]
        roots = np.arange(len(tile))
        ends = min_match_lengths(lengths, similarity_percent).searchsorted(
            lengths, "right"
        )
        ends[lengths > self.longest] = 0
        has_clusters = "cluster" in tile.schema.names
        clusters = (
            tile["cluster"].to_numpy()[order] if has_clusters else np.zeros_like(order)
        )
        in_small_cluster = np.bincount(clusters)[clusters] <= _PARTITION_BITS
        small_cluster_rows = np.flatnonzero(in_small_cluster)
        large_cluster_rows = np.flatnonzero(~in_small_cluster)
        cuts = (
            self._cuts(tile["tile"][0].as_py() % 2**32)
            if len(large_cluster_rows)
            else []
        )
        # A close pair shares many blocks, so track seen pairs to avoid verifying it repeatedly.
        seen_pairs = np.zeros(
            1 << min(2 * len(tile).bit_length(), _MOST_JUDGED_BITS), np.int64
        )
        for start in range(0, fingerprints.shape[1] - 1, _FINGERPRINT_WORDS):
            words = fingerprints[order, start : start + _FINGERPRINT_WORDS].view(
                np.uint64
            )
            make_partition = partial(
                _TilePartition, words=words, ends=ends, roots=roots
            )
            # Compare adjacent rows first, which connects large near-duplicate groups in linear time.
            for max_candidates, pass_cuts in ((1, cuts[:2]), (len(tile), cuts)):
                cluster_pairs = make_partition(small_cluster_rows).close_pairs(
                    clusters[small_cluster_rows], max_candidates
                )
                pairs = chain(
                    cluster_pairs,
                    _find_pairs_by_blocking(
                        large_cluster_rows,
                        words,
                        make_partition,
                        pass_cuts,
                        max_candidates,
                    ),
                )
                pairs = _filter_seen_pairs(pairs, seen_pairs) if verify else pairs
                for left, right in _coalesce_pair_batches(pairs, _COMPARED_AT_ONCE):
                    if verify and len(left):
                        is_match = verify(order[left], order[right])
                        left, right = left[is_match], right[is_match]
                    roots[:] = union_components(roots, left, right)
        first_rows = np.full(len(tile), len(tile))
        np.minimum.at(first_rows, roots, order)
        return first_rows[roots][np.argsort(order)]


def iter_tile_batches(
    lines: DataFrame, sizes: Mapping[int, int], searches: Mapping[int, BlockSearch]
) -> Iterator[DataFrame]:
    """Yield batches of tiles, with one row per ``node``, ``tile`` and ``band``.

    ``fingerprint`` holds the words of all the line's ``prints`` (only one in a partitioned band),
    followed by its ``length``. ``sizes`` maps each band to its row count.
    """
    steps = [
        (band, block_index)
        for band, search in sorted(searches.items())
        for block_index in range(search.tries if search.outer_bits else 1)
    ]
    target_rows = max(sum(sizes.values()), _LEAST_WAVE_ROWS)
    for batch in batch_by_size(steps, target_rows, lambda step: sizes[step[0]]):
        unpartitioned_bands, bucket_exprs = [], {}
        for band, band_steps in groupby(batch, lambda step: step[0]):
            if (search := searches[band]).outer_bits:
                bucket_exprs[band] = ", ".join(
                    search.bucket(block_index) for _, block_index in band_steps
                )
            else:
                unpartitioned_bands.append(band)
        tiles = lines.filter(col("band").isin(unpartitioned_bands)).selectExpr(
            "bigint(band) AS tile",
            "node",
            "prints || array(length) AS fingerprint",
            "band",
        )
        if bucket_exprs:
            exploded_lines = lines.filter(col("band").isin(*bucket_exprs)).withColumn(
                "kind", expr(f"explode(sequence(0, {KINDS - 1}))")
            )
            fingerprint = expr(
                f"slice(prints, kind * {_FINGERPRINT_WORDS} + 1, {_FINGERPRINT_WORDS}) || array(length)"
            )
            when_clauses = " ".join(
                f"WHEN {band} THEN array({keys})" for band, keys in bucket_exprs.items()
            )
            fingerprint_df = exploded_lines.withColumn("fingerprint", fingerprint)
            rows_per_partition = 2 * search.tile_rows
            tiles = tiles.union(
                assign_tiles(
                    fingerprint_df,
                    f"CASE band {when_clauses} END",
                    rows_per_partition,
                    "band",
                )
            )
        yield tiles
