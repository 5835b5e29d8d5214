"""Find terms that meet a minimum document frequency per language, using prefix refinement.

A prefix's document frequency is an upper bound for every term that starts with it. Prefixes are
therefore counted level by level, doubling in byte length each time, and all terms under an
infrequent prefix are pruned. A term is frequent if it passes the level at which it is complete. The
long tail of rare strings, such as encoded data or unspaced sentences, is never shuffled in full.

Texts are scanned once and never shuffled. Each task pre-aggregates its texts into partial counts,
which the levels then use. Each document belongs to one task, so distinct counts sum exactly.

A term is a run of letters and non-ASCII characters, of any length, with A to Z lowercased.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, substring

from arearisk.llm import joins
from arearisk.llm.arrays import (
    from_utf8_buffers,
    lengths_to_offsets,
    tokenize_words,
    run_start_mask,
    to_utf8_buffers,
    slice_by_bytes,
)
from arearisk.operators.skew import LookupTable
from arearisk.runtime import IterationCheckpoint, materialise_with_metrics

_INITIAL_PREFIX_BYTES = 4
_SLICE_BYTES = 16 << 20
_DIGITS_TO_SPACES = bytes.maketrans(b"0123456789", b" " * 10)
_LOW_32_BITS_MASK = 0xFFFFFFFF

_PARTIAL_COUNTS_SCHEMA = """lang string, term binary, documents array<int>,
    parts array<int>, counts array<int>"""


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values.astype(np.int32)
    )


def _count_documents_by_level(terms: pa.Array, pairs: np.ndarray) -> pa.Array:
    """Count, per sorted term and level, the documents where it is the first term with its prefix.

    Summing over the terms under a prefix counts each of its documents once. ``pairs`` holds the
    sorted, distinct (document, term) pairs, packed into the high and low 32 bits of an integer.
    """
    lengths = pc.binary_length(terms).to_numpy()
    num_levels = np.ones(len(terms), np.int64)
    counts = []
    while len(pairs):
        width = _INITIAL_PREFIX_BYTES << len(counts)
        term_ids = pairs & _LOW_32_BITS_MASK
        prefixes = pc.binary_slice(terms, 0, width)
        prefix_ids = lengths_to_offsets(
            pc.not_equal(prefixes[1:], prefixes[:-1]).to_numpy(False)
        )
        first_term_ids = term_ids[
            run_start_mask(pairs - term_ids + prefix_ids[term_ids])
        ]
        counts.append(np.bincount(first_term_ids, minlength=len(terms)))
        num_levels += lengths >= width
        pairs = pairs[(lengths >= width)[term_ids]]
    return _to_list_array(
        np.transpose(counts)[np.arange(len(counts)) < num_levels[:, None]], num_levels
    )


def _count_batch_terms(
    lang: pa.Scalar, texts: pa.Array, parts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    data, offsets = to_utf8_buffers(texts)
    words, lengths = tokenize_words(
        from_utf8_buffers(data.tobytes().translate(_DIGITS_TO_SPACES), offsets)
    )
    if not len(words):
        return
    order = pc.sort_indices(words.dictionary).to_numpy()
    terms = words.dictionary.take(order).cast(pa.binary())
    term_ids = np.argsort(order)[words.indices.to_numpy()]

    pairs = np.sort(np.arange(len(texts)).repeat(lengths) << 32 | term_ids)
    doc_counts = _count_documents_by_level(terms, pairs[run_start_mask(pairs)])
    pairs = np.sort(term_ids << 32 | parts.repeat(lengths))
    starts = np.flatnonzero(run_start_mask(pairs))
    parts_per_term = np.bincount(pairs[starts] >> 32)
    yield pa.record_batch(
        {
            "lang": pa.repeat(lang.cast(pa.string()), len(terms)),
            "term": terms,
            "documents": doc_counts,
            "parts": _to_list_array(pairs[starts] & _LOW_32_BITS_MASK, parts_per_term),
            "counts": _to_list_array(
                np.diff(starts, append=len(pairs)), parts_per_term
            ),
        }
    )


def compute_partial_term_counts(rows: DataFrame) -> DataFrame:
    """Checkpoint partial term counts for rows with a ``lang``, an integer ``part`` and a ``text``.

    Each output row has a ``lang``, a ``term``, its contribution to the ``documents`` count at each
    level, and its ``counts`` in the ``parts`` where it occurs. A term has one row per input slice.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                group = batch.filter(pc.equal(batch["lang"], lang))
                for chunk in slice_by_bytes(group["text"], _SLICE_BYTES):
                    yield from _count_batch_terms(
                        lang, group["text"][chunk], group["part"][chunk].to_numpy()
                    )

    partial_counts = rows.select("lang", "part", "text").mapInArrow(
        count_terms, _PARTIAL_COUNTS_SCHEMA
    )
    return IterationCheckpoint(rows.sparkSession).replace(partial_counts)


def refine_prefixes(
    partial_counts: DataFrame, min_doc_freq: int
) -> Iterator[DataFrame]:
    """Yield, per level, each ``lang`` and ``prefix`` found in at least ``min_doc_freq`` documents.

    A prefix shorter than its level's width is a whole term and is flagged ``complete``.
    """
    terms = partial_counts.select("lang", "term", "documents")
    with IterationCheckpoint(partial_counts.sparkSession) as checkpoint:
        for level in count():
            width = _INITIAL_PREFIX_BYTES << level
            prefixed = terms.withColumn("prefix", substring("term", 1, width))
            doc_freqs = prefixed.groupBy("lang", "prefix").agg(
                expr(f"sum(documents[{level}]) AS found")
            )
            frequent, metrics = materialise_with_metrics(
                doc_freqs.filter(col("found") >= min_doc_freq).selectExpr(
                    "lang", "prefix", f"length(prefix) < {width} AS complete"
                ),
                bytes=f"sum(IF(complete, NULL, 64L + octet_length(lang) + {width}))",
            )
            yield frequent
            if not metrics["bytes"]:
                return
            incomplete = frequent.filter("NOT complete").drop("complete")
            lookup = LookupTable(
                incomplete, ["lang", "prefix"], joins.BROADCAST_BYTES, metrics["bytes"]
            )
            candidates = prefixed.filter(length("term") >= width)
            terms = checkpoint.replace(
                lookup.onto(candidates, "left_semi").drop("prefix")
            )


def find_frequent_terms(partial_counts: DataFrame, min_doc_freq: int) -> DataFrame:
    """Return each ``lang`` and ``term`` pair found in at least ``min_doc_freq`` documents."""
    prefixes = reduce(DataFrame.union, refine_prefixes(partial_counts, min_doc_freq))
    return prefixes.filter("complete").selectExpr("lang", "prefix AS term")
