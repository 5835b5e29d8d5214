"""Line deduplication keeps disk usage low, and its optimizations lose no matches."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arearisk.llm import block_search
from arearisk.llm.arrays import normalize_texts
from arearisk.llm.block_search import (
    BlockSearch,
    band_upper_bounds,
    min_match_lengths,
    iter_tile_batches,
)
from arearisk.llm.edit_distance import LineMatcher, edit_distance
from arearisk.llm.line_dedup import LineDedupConfig, drop_duplicate_lines
from arearisk.runtime import IterationCheckpoint
from tests.llm import plain
from tests.llm.corpus import make_documents_df, sort_rows
from tests.llm.test_line_dedup import reference_line_dedup, add_typos
from tests.support import track_job_metrics


def generate_line(rng, length, alphabet="abcdefghijklmnopqrstuvwxyz"):
    return "".join(rng.choices(alphabet, k=length))


def test_distinct_lines_shuffle_fewer_bytes_than_input_size(spark):
    rng = random.Random(0)
    lines = [generate_line(rng, rng.randint(200, 800)) for _ in range(5000)]
    docs = make_documents_df(spark, ["\n".join(lines[i::500]) for i in range(500)])
    with track_job_metrics(spark) as metrics:
        assert (
            drop_duplicate_lines(docs, removed="gone").filter("size(gone) > 0").count()
            == 0
        )
    assert metrics.shuffled_bytes < sum(map(len, lines))


def test_each_batch_cleans_up_shuffle_files_and_preserves_edges(spark, monkeypatch):
    """Uses synthetic lines and copies of them with typos."""
    rng = random.Random(1)
    lines = [generate_line(rng, length) for length in [100] * 60 + [30, 300] * 5]
    lines += [add_typos(rng, line, 3) for line in lines]
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    original_replace = IterationCheckpoint.replace
    leaked_files_per_batch = []

    def list_shuffle_files():
        return {
            name
            for name in disk_manager.getAllFiles().mkString("\n").split()
            if "shuffle" in name
        }

    def replace_spy(checkpoint, df):
        files_before = list_shuffle_files()
        checkpointed_df = original_replace(checkpoint, df)
        deadline = time.monotonic() + 5
        if "cluster" in df.columns:
            # Spark deletes shuffle files asynchronously.
            while list_shuffle_files() - files_before and time.monotonic() < deadline:
                time.sleep(0.05)
            leaked_files_per_batch.append(list_shuffle_files() - files_before)
        return checkpointed_df

    monkeypatch.setattr(block_search, "_LEAST_WAVE_ROWS", 0)
    monkeypatch.setattr(IterationCheckpoint, "replace", replace_spy)
    actual = drop_duplicate_lines(
        make_documents_df(spark, lines), LineDedupConfig(tile_rows=50)
    )
    assert sort_rows(actual["doc_id", "text"]) == reference_line_dedup(
        list(enumerate(lines))
    )
    assert len(leaked_files_per_batch) > 2 and not any(leaked_files_per_batch)


def test_batch_size_stays_constant_as_tile_replication_grows(spark, monkeypatch):
    monkeypatch.setattr(block_search, "_LEAST_WAVE_ROWS", 0)
    fingerprints_sql = "transform(sequence(1, 16), no -> xxhash64(id, no)) AS prints"
    lines = spark.range(8000).selectExpr(
        "id AS node", fingerprints_sql, "50L AS length", "id % 2 AS band"
    )
    band_sizes, batch_sizes = {0: 4000, 1: 4000}, []
    for tile_rows in (2000, 800):
        searches = dict.fromkeys(band_sizes, BlockSearch.among(4000, tile_rows))
        batch_sizes.append(
            [tiles.count() for tiles in iter_tile_batches(lines, band_sizes, searches)]
        )
    assert len(batch_sizes[0]) < len(batch_sizes[1]) and {
        *batch_sizes[0],
        *batch_sizes[1],
    } == {16_000}


@pytest.mark.parametrize("percent", [0, 1, 50, 80, 95, 100])
def test_similar_lines_are_at_most_one_band_apart(percent):
    lengths = np.arange(1, 200_000)
    upper_bounds = band_upper_bounds(percent)
    lowest_bands = upper_bounds.searchsorted(min_match_lengths(lengths, percent))
    assert set(upper_bounds.searchsorted(lengths) - lowest_bands) <= {0, 1}


def test_partitioned_tile_has_high_recall_on_planted_pairs():
    """Uses synthetic fingerprints. The planted pairs agree in 76% of their bits."""
    rng = np.random.default_rng(2)
    num_rows = 70_000
    num_planted = 2000
    words = rng.integers(-(2**63), 2**63, (num_rows, 8))
    flip_mask = rng.permuted(np.tile(np.arange(512) < 123, (num_planted, 1)), axis=1)
    words[-num_planted:] = words[:num_planted] ^ np.packbits(flip_mask, axis=1).view(
        np.int64
    )
    fingerprints = pa.FixedSizeListArray.from_arrays(
        np.insert(words, 8, 50, axis=1).ravel(), 9
    )
    tile = pa.record_batch({"tile": [7] * num_rows, "fingerprint": fingerprints})
    roots = BlockSearch.among(num_rows).roots(tile, 80)
    assert (roots[:-num_planted] == np.arange(num_rows - num_planted)).all()
    assert (roots[-num_planted:] == np.arange(num_planted)).mean() > 0.97


@pytest.mark.parametrize("percent", [0, 50, 80, 95])
@pytest.mark.parametrize("letters", ["ab", "abcdefgh é語"])
def test_batched_matching_is_exact_for_mixed_length_pairs(percent, letters):
    """Uses synthetic lines with copies truncated and edited to near the similarity threshold."""
    rng, lines = random.Random(3), []
    for length in [*range(2, 300), *[63, 64, 65, 127, 128, 129] * 5]:
        line = generate_line(rng, length, letters)
        max_edits = length * (100 - percent) // 100
        num_trimmed = rng.randint(0, max_edits // 2)
        variant = add_typos(
            rng, line[num_trimmed:], min(max_edits + 2, length) - num_trimmed
        )
        lines += rng.sample([line, variant], 2)
    expected = [
        100 * edit_distance(a, b) <= (100 - percent) * max(len(a), len(b))
        for a, b in zip(lines[::2], lines[1::2], strict=True)
    ]
    left = np.arange(0, len(lines), 2)
    assert LineMatcher(lines, percent)(left, left + 1).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZ9É \t,-\x00", max_size=12)))
def test_normalize_texts_joins_words_with_spaces(texts):
    expected = [" ".join(plain.tokenize_words(text)) for text in texts]
    assert normalize_texts(pa.array(texts, pa.string())).to_pylist() == expected
