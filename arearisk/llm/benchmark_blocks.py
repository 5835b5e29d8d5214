"""Distribute a benchmark of any size as blocks of word windows that every task can scan.

A benchmark that fits in one block is broadcast. A larger one is tokenized once, by tasks that write
its blocks to the shared scratch directory, and only the file URIs are collected to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arearisk.llm import task_files
from arearisk.llm.arrays import lengths_to_offsets, tokenize_words, concat_ranges
from arearisk.runtime import batch_by_size, materialise_with_metrics, new_scratch_dir
from arearisk.sources.storage import qualify_path

# Each task caches this many blocks in memory and re-reads the rest on demand.
_MAX_CACHED_BLOCKS = 4


def tokenize_items(items: pa.Table) -> pa.RecordBatch:
    """Tokenize each item's text, returning ``item_id`` and ``words``."""
    words, word_counts = tokenize_words(items["text"].combine_chunks())
    word_lists = pa.LargeListArray.from_arrays(lengths_to_offsets(word_counts), words)
    return pa.record_batch(
        {"item_id": items["item_id"].combine_chunks(), "words": word_lists}
    )


class WindowIndex:
    """Index of the sliding windows in a block of items, represented as spans of their ``words``.

    Each item is split into seeds half a window long. Every window contains a complete seed and is
    assigned to the first one it contains, so a window can only match a text if its seed does.
    """

    def __init__(self, block: pa.RecordBatch, window_words: int):
        self.words = block["words"].values
        offsets = block["words"].offsets.to_numpy()
        self._item_ids = block["item_id"]
        self._firsts = offsets[:-1]
        word_counts = np.diff(offsets)
        self._lengths = np.minimum(word_counts, window_words)
        self._lasts = offsets[1:] - self._lengths
        half_lengths = np.maximum(1, (self._lengths + 1) // 2)
        seed_counts = np.where(
            word_counts > 0, 1 - (self._lengths - word_counts) // half_lengths, 0
        )
        self._owners = np.arange(len(block)).repeat(seed_counts)
        self.seed_lengths = half_lengths.repeat(seed_counts)
        seed_positions = concat_ranges(np.zeros_like(seed_counts), seed_counts)
        self.seed_starts = (
            self._firsts[self._owners] + seed_positions * self.seed_lengths
        )

    def of_seeds(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and item ID of each window assigned to the given seeds."""
        item_indices = self._owners[seeds]
        seed_starts = self.seed_starts[seeds]
        first_starts = np.maximum(
            seed_starts - self.seed_lengths[seeds] + 1, self._firsts[item_indices]
        )
        window_counts = (
            np.minimum(seed_starts, self._lasts[item_indices]) - first_starts + 1
        )
        item_ids = self._item_ids.take(item_indices).to_numpy(zero_copy_only=False)
        return (
            concat_ranges(first_starts, window_counts),
            self._lengths[item_indices].repeat(window_counts),
            item_ids.repeat(window_counts),
        )


class _BlockReader:
    """Reusable iterable that yields a ``WindowIndex`` for each stored block."""

    def __init__(self, uris: Sequence[str], window_words: int):
        self._window_words = window_words
        self._others = uris[_MAX_CACHED_BLOCKS:]
        self._kept = [self._read(uri) for uri in uris[:_MAX_CACHED_BLOCKS]]

    def __iter__(self) -> Iterator[WindowIndex]:
        yield from self._kept
        yield from map(self._read, self._others)

    def _read(self, uri: str) -> WindowIndex:
        with task_files.open_file(uri) as file:
            content = file.read_buffer()
        return WindowIndex(
            pa.ipc.open_stream(content).read_next_batch(), self._window_words
        )


def _write_blocks(items: DataFrame, num_blocks: int, block_bytes: int) -> list[str]:
    spark = items.sparkSession
    scratch_dir = qualify_path(spark, new_scratch_dir(spark, "benchmark"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_prefix = task_files.make_attempt_name()
        for block_index, block_batches in enumerate(
            batch_by_size(batches, block_bytes, lambda batch: batch.nbytes)
        ):
            block = tokenize_items(pa.Table.from_batches(block_batches))
            uri = f"{scratch_dir}/{file_prefix}-{block_index}.arrows"
            with task_files.create(uri) as file, pa.ipc.new_stream(
                file, block.schema
            ) as stream:
                stream.write(block)
            yield pa.record_batch({"uri": [uri]})

    partitioned_items = items.distinct().repartition(num_blocks, "text", "item_id")
    return [
        row.uri
        for row in partitioned_items.mapInArrow(write_partition, "uri string").collect()
    ]


def distribute_benchmark(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> tuple[Callable[[], Iterable[WindowIndex]], int]:
    """Return a function that loads the blocks within a task, and the benchmark size in bytes."""
    items, metrics = materialise_with_metrics(
        benchmark.selectExpr(
            "coalesce(string(item_id), '') AS item_id", "text AS text"
        ),
        bytes="coalesce(sum(16 + octet_length(item_id) + coalesce(octet_length(text), 0)), 0)",
    )
    if metrics["bytes"] <= block_bytes:
        broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())
        return (
            lambda: [WindowIndex(tokenize_items(broadcast_items.value), window_words)],
            metrics["bytes"],
        )
    uris = _write_blocks(items, math.ceil(metrics["bytes"] / block_bytes), block_bytes)
    return lambda: _BlockReader(uris, window_words), metrics["bytes"]
