"""Grows subtrees whose samples are colocated in one task, using the ``find_best_cuts`` criterion.

A node with many more samples than bins is cut using its histogram. Only the smaller child's
histogram is rebuilt; the larger child's is obtained by subtraction. Smaller nodes are grown in
batches, one level at a time. Their samples are sorted by each feature, gains are evaluated only at
bin boundaries, and a sample is dropped once it is the only one in its node.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from arearisk.models.cuts import (
    MOST_BINS,
    find_best_cuts,
    encode_cell_keys,
    build_histogram,
    mix_hash,
    extract_nonempty_cells,
    pack_weighted_labels,
)
from arearisk.models.tree_table import NODE_DTYPE
from arearisk.runtime import batch_by_size

# Nodes with more than _SORTED_SAMPLES samples are cut using histograms. The rest are grown in
# batches of up to about _SORTED_AT_ONCE samples, which fit in the CPU cache.
_SORTED_SAMPLES, _SORTED_AT_ONCE = 4_000, 16_000


def child_seeds(lots: np.ndarray) -> np.ndarray:
    """Derive the seeds of each node's left and right child from the parent seeds in ``lots``."""
    return mix_hash(lots[:, None], np.arange(1, 3)).ravel()


def _sort_samples_by_bin(bins: np.ndarray, sizes: np.ndarray, bin_bits: int) -> tuple:
    """Sort the samples of consecutive nodes by node and bin, separately for each feature.

    Returns the sorted cell keys and sample positions. A cell key is a bin with its node index in
    the high bits. Narrow keys sort fastest, so sort keys store only a sample's offset in its node.
    """
    offset_bits = int(sizes.max() - 1).bit_length()
    node_starts = (np.cumsum(sizes) - sizes).repeat(sizes)
    key_dtype = (
        np.uint32 if len(sizes) << bin_bits + offset_bits <= 1 << 32 else np.int64
    )
    node_prefixes = (np.arange(len(sizes)) << bin_bits + offset_bits).repeat(sizes)
    keys = bins.astype(key_dtype, copy=False) << offset_bits
    keys |= (node_prefixes + np.arange(len(node_starts)) - node_starts).astype(
        key_dtype
    )
    keys.sort()
    positions = (keys & (1 << offset_bits) - 1).astype(np.intp)
    positions += node_starts
    keys >>= offset_bits
    return keys, positions


def _find_bin_boundaries(cell_keys: np.ndarray, node_ends: np.ndarray) -> np.ndarray:
    """Return the flat index of the last sample in each bin, excluding each node's final bin."""
    is_boundary = np.empty(cell_keys.shape, bool)
    flat_keys = cell_keys.ravel()
    np.not_equal(flat_keys[1:], flat_keys[:-1], out=is_boundary.ravel()[:-1])
    is_boundary[:, node_ends] = False
    return np.flatnonzero(is_boundary)


def _cumsum_by_node(
    sums: np.ndarray, starts: np.ndarray, node_sums: np.ndarray
) -> np.ndarray:
    """Compute in-place cumulative sums along each row of ``sums``, restarting at every node."""
    sums[:, starts[1:]] -= node_sums[:-1]
    return sums.cumsum(axis=1, out=sums)


def _gains(left: np.ndarray, totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each cut's squared error reduction from its ``left`` sums and its node's sums."""
    left_weight = left.imag.copy()
    right_weight = weights - left_weight
    right_mean = totals - left.real
    gains = left.real / left_weight
    right_mean /= right_weight
    gains -= right_mean
    gains *= gains
    right_weight *= left_weight
    right_weight /= weights
    gains *= right_weight
    return gains


class _SubtreeBuilder:
    """Builds several subtrees, storing nodes in creation order. A node is a leaf until it's cut."""

    def __init__(
        self, roots: np.ndarray, samples: np.ndarray, features: np.ndarray, depth: int
    ):
        self._bins = np.ascontiguousarray(samples["bins"].T[features])
        self._features = features
        self._sums = pack_weighted_labels(samples["label"], samples["weight"])
        max_nodes = 2 * len(samples)
        self._count = len(roots)
        self._feature = np.full(max_nodes, -1, np.int8)
        self._cut = np.zeros(max_nodes, np.int16)
        self._link, self._branch, self._room = np.empty((3, max_nodes), np.int64)
        self._lot = np.empty(max_nodes, np.uint64)
        self._whole = np.empty(max_nodes, complex)
        self._branch[: len(roots)], self._lot[: len(roots)] = (
            range(len(roots)),
            roots["lot"],
        )
        self._room[: len(roots)], self.gains = depth - roots["level"], np.zeros(
            roots["low"].shape
        )

    def _part(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        cuts: np.ndarray,
        gains: np.ndarray,
        left,
    ) -> np.ndarray:
        """Apply the cuts, given their ``left`` sums, and return the indices of the left children."""
        children = slice(self._count, self._count + 2 * len(nodes))
        left_ids = np.arange(children.start, children.stop, 2)
        subtree_ids = self._branch[nodes]
        self._feature[nodes], self._cut[nodes], self._link[nodes] = (
            features,
            cuts,
            left_ids,
        )
        self._branch[children], self._room[children] = subtree_ids.repeat(2), (
            self._room[nodes] - 1
        ).repeat(2)
        self._lot[children], self._count = child_seeds(self._lot[nodes]), children.stop
        self._whole[children][::2], self._whole[children][1::2] = (
            left,
            self._whole[nodes] - left,
        )
        np.add.at(
            self.gains.ravel(), subtree_ids * self.gains.shape[1] + features, gains
        )
        return left_ids

    def _counted(self, indices: np.ndarray, num_bins: int) -> np.ndarray:
        return build_histogram(
            self._bins.take(indices, axis=1), self._sums.take(indices), num_bins
        )

    def cut_large(self, sizes: Sequence[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Cut large nodes using histograms, and yield small open nodes with their sample indices."""
        bounds = np.cumsum([0, *sizes])
        num_bins = int(self._bins.max()) + 1
        self._whole[: len(sizes)] = np.add.reduceat(self._sums, bounds[:-1])
        stack = [
            (root, np.arange(*span), None) for root, span in enumerate(pairwise(bounds))
        ]
        while stack:
            node, indices, histogram = stack.pop()
            if self._room[node] <= 0 or len(indices) == 1:
                continue
            if len(indices) <= _SORTED_SAMPLES:
                yield node, indices
                continue
            histogram = (
                self._counted(indices, num_bins) if histogram is None else histogram
            )
            cut = find_best_cuts(
                *extract_nonempty_cells(histogram, self._features), self._lot[node:]
            )
            if cut["feature"][0] < 0:
                continue
            left_sums = cut["totals"][:, 0] + 1j * cut["weights"][:, 0]
            (left,) = self._part(
                np.array([node]), cut["feature"], cut["cut"], cut["gain"], left_sums
            )
            feature_bins = self._bins[self._features.searchsorted(cut["feature"][0])]
            is_right = feature_bins.take(indices) > cut["cut"][0]
            children = [
                (left, indices.compress(~is_right)),
                (left + 1, indices.compress(is_right)),
            ]
            smaller, larger = sorted(children, key=lambda child: len(child[1]))
            if len(larger[1]) > _SORTED_SAMPLES:
                smaller_histogram = self._counted(smaller[1], num_bins)
                stack += [
                    (*larger, histogram - smaller_histogram),
                    (*smaller, smaller_histogram),
                ]
            else:
                yield from (child for child in children if self._room[child[0]] > 0)

    def grow_small(self, nodes: np.ndarray, parts: Sequence[np.ndarray]) -> None:
        """Grow open nodes down to their leaves, keeping each node's samples contiguous."""
        indices = np.concatenate(parts)
        sizes = np.array([*map(len, parts)])
        bins = self._bins.take(indices, axis=1)
        sums = self._sums.take(indices)
        is_varying = bins.min(axis=1) < bins.max(axis=1)
        bin_bits = int(bins.max()).bit_length()
        bins = bins[is_varying].astype(np.uint32)
        features = self._features[is_varying]
        bin_mask = (1 << bin_bits) - 1
        while len(nodes) and len(features):
            starts = np.cumsum(sizes) - sizes
            num_samples = len(sums)
            cell_keys, positions = _sort_samples_by_bin(bins, sizes, bin_bits)
            cumsums = _cumsum_by_node(
                sums.take(positions, mode="wrap"), starts, self._whole[nodes]
            )
            boundaries = _find_bin_boundaries(cell_keys, starts + sizes - 1)
            parents, best, gains = self._best_ends(
                nodes, features, cell_keys, bin_bits, cumsums, boundaries
            )
            feature_idx, cut_positions = np.divmod(best, num_samples)
            cuts = (cell_keys.take(best) & bin_mask) + (
                cell_keys.take(best + 1) & bin_mask
            ) >> 1
            left_ids = self._part(
                nodes[parents], features[feature_idx], cuts, gains, cumsums.take(best)
            )

            # Each child is a contiguous range in the sort order of its parent's cut feature.
            left_sizes = cut_positions + 1 - starts[parents]
            child_sizes = np.concatenate([left_sizes, sizes[parents] - left_sizes])
            children = np.append(left_ids, left_ids + 1)
            child_starts = np.append(best - left_sizes, best) + 1
            active = np.flatnonzero((child_sizes > 1) & (self._room[children] > 0))
            nodes = children[active]
            sizes = child_sizes[active]
            offsets = (child_starts[active] - np.cumsum(sizes) + sizes).repeat(sizes)
            active_samples = positions.take(offsets + np.arange(len(offsets)))
            bins = bins.take(active_samples, axis=1, mode="wrap")
            sums = sums.take(active_samples)

    def _best_ends(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        cell_keys: np.ndarray,
        bin_bits: int,
        cumsums: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of nodes with positive gain, their best ``ends``, and the gains."""
        node_sums = self._whole[nodes]
        end_keys = cell_keys.take(ends, mode="wrap")
        node_idx, max_gains = (end_keys >> bin_bits).astype(np.intp), np.zeros(
            len(nodes)
        )
        totals, weights = (
            part.take(node_idx, mode="wrap")
            for part in (node_sums.real, node_sums.imag)
        )
        gains = _gains(cumsums.take(ends, mode="wrap"), totals, weights)
        np.maximum.at(max_gains, node_idx, gains)
        splittable = np.flatnonzero(max_gains > 0)
        target_gains = np.where(max_gains > 0, max_gains, -1)
        tied = np.flatnonzero(gains == target_gains.take(node_idx, mode="wrap"))
        ends, node_idx, best = (
            ends[tied],
            node_idx[tied],
            np.full(len(nodes), np.iinfo(np.int64).max),
        )
        keys = encode_cell_keys(
            0,
            features[ends // cell_keys.shape[1]],
            end_keys[tied] & (1 << bin_bits) - 1,
        )
        tiebreakers = mix_hash(keys, self._lot[nodes][node_idx]).view(np.int64)
        np.minimum.at(best, node_idx, tiebreakers << 32 | ends)
        return splittable, best[splittable] & 0xFFFFFFFF, max_gains[splittable]

    def branches(self) -> list[np.ndarray]:
        """Return the nodes of each subtree, with child links relative to the subtree's root."""
        subtree_ids = self._branch[: self._count]
        order = np.argsort(subtree_ids, kind="stable")
        sizes = np.bincount(subtree_ids)
        starts = np.cumsum(sizes) - sizes
        local_ids = np.empty(len(order), np.int64)
        local_ids[order] = np.arange(len(order)) - starts.repeat(sizes)
        nodes = np.empty(len(order), NODE_DTYPE)
        node_sums = self._whole[order]
        nodes["feature"], nodes["cut"] = self._feature[order], self._cut[order]
        nodes["link"] = np.rint(node_sums.real / node_sums.imag)
        internal = np.flatnonzero(nodes["feature"] >= 0)
        nodes["link"][internal] = local_ids[self._link[order[internal]]]
        return np.split(nodes, starts[1:])


def grow_subtrees(
    roots: np.ndarray, parts: Sequence[np.ndarray], features: np.ndarray, depth: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Grow a subtree from all of each root's samples, and return the nodes and gains by feature."""
    builder = _SubtreeBuilder(roots, np.concatenate(parts), features, depth)
    small_nodes = builder.cut_large([*map(len, parts)])
    for batch in batch_by_size(small_nodes, _SORTED_AT_ONCE, lambda node: len(node[1])):
        nodes, indices = zip(*batch, strict=True)
        builder.grow_small(np.array(nodes), indices)
    return builder.branches(), builder.gains
