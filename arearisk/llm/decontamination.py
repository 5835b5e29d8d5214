"""Detect benchmark contamination in training documents using one FM-index per shard.

Each task splits its documents into shards of a few megabytes and indexes their words. Benchmark
windows are located in each index by backward search, and overlapping matches are merged into spans
to remove. The benchmark is supplied in bounded-size blocks by ``benchmark_blocks``, and every block
is searched against the same index. The corpus is therefore read once, indexed once and never
shuffled, regardless of benchmark size.

ASCII letters are lower-cased; a word is a run of letters, digits and non-ASCII characters. A window
is a word n-gram of an item, or the whole item if it is shorter. Null and empty texts have no words,
so such documents are clean and such items match nothing. Items with the same ID count as one, and a
null item ID is treated as the empty string. Each corpus row is evaluated independently, regardless
of its ID. An empty benchmark leaves all documents clean, and an empty corpus gives empty output. A
very long text gets its own shard and is searched in full. Other columns are preserved regardless of
name.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    expr,
    length,
    lit,
    size,
    substring,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from arearisk.llm.arrays import (
    WORD_PATTERN,
    lengths_to_offsets,
    tokenize_words,
    concat_ranges,
    slice_by_bytes,
)
from arearisk.llm.benchmark_blocks import WindowIndex, distribute_benchmark
from arearisk.llm.edits import with_edited_text
from arearisk.llm.fm_index import FMIndex
from arearisk.schema import unique_column_name

# This shard size minimises indexing cost. The whole benchmark is searched in every shard, so the
# shard size is increased for benchmarks larger than this.
_OPTIMAL_SHARD_BYTES = 2 << 20

# Each span holds a word range and a character range, both zero-based and end-exclusive.
_HITS_SCHEMA = """struct<n_words: long, items: array<string>,
                  spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"""


@dataclass(frozen=True)
class ContaminationConfig:
    """A document is contaminated if matched windows cover at least ``least_percent`` of its words.

    ``shard_bytes`` and ``block_bytes`` limit task memory without affecting the result.
    """

    window_words: int = 13
    least_percent: int = 5
    shard_bytes: int = 8 << 20
    block_bytes: int = 8 << 20


class _ShardIndex:
    """An FM-index over one shard of texts that accumulates matches across searches."""

    def __init__(self, texts: pa.Array):
        words, word_counts = tokenize_words(texts)
        # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
        token_ids = words.indices.to_numpy() + len(texts)
        self._index = FMIndex(
            np.insert(token_ids, np.cumsum(word_counts), np.arange(len(texts)))
        )
        self._texts = texts
        self._vocabulary = words.dictionary
        self._offsets = lengths_to_offsets(word_counts + 1)
        # Difference array of match coverage: +1 at a match's first word, -1 just past its last.
        self._opened = np.zeros(self._offsets[-1], np.int64)
        self._items: dict[int, set[str]] = defaultdict(set)

    def search(self, windows: WindowIndex) -> None:
        """Find and record every occurrence of the given windows."""
        vocab_mapping = pc.add(
            pc.index_in(windows.words.dictionary, self._vocabulary), len(self._texts)
        )
        query_tokens = vocab_mapping.fill_null(-1).to_numpy()[
            windows.words.indices.to_numpy()
        ]
        _, seed_match_counts = self._index.search(
            query_tokens, windows.seed_starts, windows.seed_lengths
        )
        starts, lengths, item_ids = windows.of_seeds(np.flatnonzero(seed_match_counts))
        index_rows, match_counts = self._index.search(query_tokens, starts, lengths)
        columns = {
            "row": index_rows,
            "matches": match_counts,
            "length": lengths,
            "id": item_ids,
        }
        self._locate(
            pd.DataFrame(
                {name: values[match_counts > 0] for name, values in columns.items()}
            )
        )

    def _locate(self, matches_pdf: pd.DataFrame) -> None:
        distinct_pdf = matches_pdf.drop_duplicates(["row", "length"])
        occurrences_pdf = distinct_pdf.loc[
            distinct_pdf.index.repeat(distinct_pdf.matches), ["row", "length"]
        ]
        starts = self._index.locate(
            concat_ranges(distinct_pdf.row.to_numpy(), distinct_pdf.matches.to_numpy())
        )
        np.add.at(self._opened, starts, 1)
        np.add.at(self._opened, starts + occurrences_pdf.length.to_numpy(), -1)
        occurrences_pdf["text"] = np.searchsorted(self._offsets, starts, "right") - 1
        text_items_pdf = occurrences_pdf.drop_duplicates().merge(
            matches_pdf.drop_duplicates()
        )
        for text_index, item_id in (
            text_items_pdf[["text", "id"]].drop_duplicates().itertuples(index=False)
        ):
            self._items[text_index].add(item_id)

    def hits(self) -> Iterator[dict]:
        """Yield the word count, matched item IDs and merged spans for each text."""
        coverage_mask = np.cumsum(self._opened) > 0
        offsets = self._offsets.tolist()
        for i in range(len(self._texts)):
            text_mask = coverage_mask[offsets[i] : offsets[i + 1] - 1]
            item_ids = self._items.get(i, ())
            spans = _build_spans(self._texts[i].as_py(), text_mask) if item_ids else []
            yield {"n_words": len(text_mask), "items": sorted(item_ids), "spans": spans}


def _build_spans(text: str, coverage_mask: np.ndarray) -> list[dict]:
    word_spans = [word.span() for word in WORD_PATTERN.finditer(text)]
    run_bounds = np.flatnonzero(
        np.diff(coverage_mask, prepend=False, append=False)
    ).reshape(-1, 2)
    return [
        {
            "first_word": first,
            "end_word": end,
            "start": word_spans[first][0],
            "end": word_spans[end - 1][1],
        }
        for first, end in run_bounds.tolist()
    ]


def _find_hits(
    texts: pa.Array, blocks: Iterable[WindowIndex], shard_bytes: int
) -> Iterator[dict]:
    for shard_slice in slice_by_bytes(texts, shard_bytes):
        shard = _ShardIndex(texts[shard_slice])
        for windows in blocks:
            shard.search(windows)
        yield from shard.hits()


def _with_hits(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: ContaminationConfig
) -> tuple[DataFrame, str]:
    open_blocks, benchmark_bytes = distribute_benchmark(
        benchmark_df, rule.window_words, rule.block_bytes
    )
    shard_bytes = min(rule.shard_bytes, max(benchmark_bytes, _OPTIMAL_SHARD_BYTES))
    arrow_type = to_arrow_type(DataType.fromDDL(_HITS_SCHEMA))

    @arrow_udf(_HITS_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        blocks = open_blocks()
        for texts in batches:
            yield pa.array(list(_find_hits(texts, blocks, shard_bytes)), arrow_type)

    hits_col = unique_column_name(docs_df.columns, "hits")
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a downstream filter.
    return docs_df.withColumn(hits_col, search.asNondeterministic()("text")), hits_col


def _count_hit_words(hits_col: str) -> Column:
    return expr(
        f"aggregate({hits_col}.spans, 0L, (n, span) -> n + span.end_word - span.first_word)"
    )


def _is_contaminated(hits_col: str, rule: ContaminationConfig) -> Column:
    num_hit_words = _count_hit_words(hits_col)
    return (num_hit_words > 0) & (
        100 * num_hit_words >= rule.least_percent * col(hits_col).n_words
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, ``items`` and ``spans`` per row.

    ``benchmark_df`` must have ``item_id`` and ``text`` columns. ``items`` holds the matched item
    IDs, sorted as strings.
    """
    with_hits_df, hits_col = _with_hits(
        docs_df.select("doc_id", "text"), benchmark_df, rule
    )
    return with_hits_df.select(
        "doc_id",
        f"{hits_col}.n_words",
        _count_hit_words(hits_col).alias("n_hit"),
        _is_contaminated(hits_col, rule).alias("contaminated"),
        f"{hits_col}.items",
        f"{hits_col}.spans",
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop contaminated rows and remove the matched spans from rows below the threshold.

    Rows without a hit are unchanged. If present, ``n_chars`` is updated for edited texts.
    """
    with_hits_df, hits_col = _with_hits(docs_df, benchmark_df, rule)
    spans = col(hits_col).spans
    clean_fragments = zip_with(
        array_prepend(spans["end"], lit(0).cast("long")),
        array_append(spans["start"], length("text").cast("long")),
        lambda start, end: substring(
            "text", (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    retained_df = with_hits_df.where(~_is_contaminated(hits_col, rule))
    return with_edited_text(
        retained_df, size(spans) > 0, array_join(clean_fragments, "")
    ).drop(hits_col)
