"""Term-distribution divergence between the sources of a language, and each source's top terms.

A language's vocabulary is the terms that meet a minimum document frequency; see ``frequent_terms``.
For each source, and for the language as a whole, every vocabulary term gets a smoothed relative
frequency, stored as a fixed-point integer. Frequencies p and q contribute floor((p - q)^2 / q) to
the chi-squared divergence. All arithmetic is integer, so the result is independent of partitioning.

A null text, language or source is treated as the empty string. A source with no vocabulary terms is
compared like any other, and a language with an empty vocabulary has divergences of 0. Every row is
a document, so duplicate rows are each counted and ids are ignored. Long texts and terms are not
truncated. Ties are broken by the item's byte order. Other columns are ignored regardless of their
names, and empty input produces empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from arearisk.llm import joins
from arearisk.llm.frequent_terms import find_frequent_terms, compute_partial_term_counts
from arearisk.operators.skew import LookupTable
from arearisk.runtime import IterationCheckpoint, materialise

# Fixed-point scale of the relative frequencies. Their squares must fit in 64 bits.
RESOLUTION = 1_000_000_000

# Sources are compared in tiles, each covering two bands of sources and one block of terms.
_BAND_SOURCES, _BLOCK_TERMS = 64, 8192


@dataclass(frozen=True)
class AuditConfig:
    """Minimum document frequency, additive smoothing, and number of terms reported per source."""

    least_documents: int = 3
    smoothing: int = 1
    top_terms: int = 200

    def share(self, count: str, total: str) -> Column:
        """Return a term's smoothed relative frequency, never 0. ``vocabulary`` may be empty."""
        numerator = f"(CAST({count} AS decimal(20)) + {self.smoothing}) * {RESOLUTION}"
        return expr(
            f"1 + {numerator} DIV greatest({total} + {self.smoothing} * vocabulary, 1)"
        )


def _build_lookup(df: DataFrame, *keys: str) -> LookupTable:
    return LookupTable(df, keys, joins.BROADCAST_BYTES)


def _aggregate_term_counts(
    partial_counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return each vocabulary term's ``count`` per source (``part``) and its ``lang_count``.

    The only shuffle is by term. Skew is bounded, because even the most frequent term has only one
    partial count per input slice.
    """
    matched = partial_counts.join(
        vocabulary.hint("merge"), ["lang", "term"], "left_semi"
    )
    counts = (
        matched.selectExpr("lang", "term", "counts", "posexplode(parts) AS (no, part)")
        .groupBy("lang", "term", "part")
        .agg(expr("sum(counts[no]) AS count"))
        .withColumn("lang_count", expr("sum(count) OVER (PARTITION BY lang, term)"))
    )
    return IterationCheckpoint(partial_counts.sparkSession).replace(counts)


def _with_totals(
    sources: DataFrame, counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Add each source's ``total`` count of vocabulary terms and its language-level statistics."""
    totals = counts.groupBy("lang", "part").agg(F.sum("count").alias("total"))
    vocabulary_sizes = vocabulary.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    return (
        sources.join(totals, ["lang", "part"], "left")
        .join(vocabulary_sizes, "lang", "left")
        .fillna(0, ["total", "vocabulary"])
        .selectExpr(
            "*",
            "sum(total) OVER (PARTITION BY lang) AS lang_total",
            f"max(part) OVER (PARTITION BY lang) DIV {_BAND_SOURCES} AS last_band",
            f"vocabulary DIV {_BLOCK_TERMS} + 1 AS blocks",
        )
    )


def _chi_square_terms(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.square(p - q) // q


def _compute_partial_divergences(key: tuple, rows: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the divergences between two bands of sources.

    A row with a null term holds a source's default frequency for unseen terms. Block 0 adds a
    baseline for the whole vocabulary at those defaults, and each block corrects it for the terms
    that it contains.
    """
    lang, vocabulary_size, block, band, other_band = (value.as_py() for value in key)
    sources = rows.filter(rows["term"].is_null()).sort_by("part")
    observed = rows.filter(rows["term"].is_valid())
    source_ids, bands, default_freqs = (
        sources[name].to_numpy() for name in ("part", "band", "p")
    )
    terms = observed["term"].combine_chunks().dictionary_encode()
    freqs = default_freqs[:, None].repeat(len(terms.dictionary), axis=1)
    freqs[np.searchsorted(source_ids, observed["part"]), terms.indices.to_numpy()] = (
        observed["p"]
    )

    sums = np.array(
        [_chi_square_terms(source_freqs, freqs).sum(axis=1) for source_freqs in freqs]
    )
    sums += (vocabulary_size * (block == 0) - freqs.shape[1]) * _chi_square_terms(
        default_freqs[:, None], default_freqs
    )
    group_ids = source_ids if band == other_band else bands
    left, right = np.nonzero(group_ids[:, None] != group_ids)
    names = {
        "source": sources["source"].take(left),
        "item": sources["source"].take(right),
    }
    return pa.table(
        {"lang": pa.repeat(lang, len(left)), **names, "value": sums[left, right]}
    )


def _compute_pairwise_divergences(
    sources: DataFrame, freqs: DataFrame, rule: AuditConfig
) -> DataFrame:
    """Return the divergence (``value``) of each ``source`` from each other ``item`` by language."""
    common_cols = ("lang", "vocabulary", "last_band", "part")
    observed = freqs.selectExpr(
        *common_cols, "term", "p", "pmod(xxhash64(term), blocks) AS block"
    )
    default_freqs = sources.withColumn("p", rule.share("0", "total")).selectExpr(
        *common_cols, "source", "p", "explode(sequence(0, blocks - 1)) AS block"
    )
    tiled = (
        observed.unionByName(default_freqs, allowMissingColumns=True)
        .selectExpr(
            "*", f"part DIV {_BAND_SOURCES} AS band", "explode(sequence(0, last_band))"
        )
        .selectExpr("*", "least(band, col) AS low", "greatest(band, col) AS high")
        .drop("last_band", "col")
    )
    partial_sums = tiled.groupBy(
        "lang", "vocabulary", "block", "low", "high"
    ).applyInArrow(
        _compute_partial_divergences,
        "lang string, source string, item string, value long",
    )
    return partial_sums.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )


def _rank_items(rows: DataFrame, part: str) -> DataFrame:
    window = Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    rank = row_number().over(window).alias("rank")
    return rows.select("lang", "source", lit(part).alias("part"), "item", "value", rank)


def audit_sources(docs: DataFrame, rule: AuditConfig = AuditConfig()) -> DataFrame:
    """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (1 is the largest).

    Where ``part`` is 'pair', the item is another source in the same language, and the value is the
    divergence from it over the whole vocabulary. Where ``part`` is 'term', the item is one of the
    source's most overrepresented terms, and the value is that term's divergence from its relative
    frequency in the whole language.
    """
    columns = ("lang", "source", "text")
    normalised = docs.selectExpr(
        *(f"coalesce(string({name}), '') AS {name}" for name in columns)
    )
    source_id = expr("row_number() OVER (PARTITION BY lang ORDER BY source) - 1")
    sources = materialise(
        normalised.select("lang", "source").distinct().withColumn("part", source_id)
    )
    partial_counts = compute_partial_term_counts(
        _build_lookup(sources, "lang", "source").onto(normalised)
    )
    vocabulary = find_frequent_terms(partial_counts, rule.least_documents)
    counts = _aggregate_term_counts(partial_counts, vocabulary)
    sources = materialise(_with_totals(sources, counts, vocabulary))
    freqs = (
        _build_lookup(sources, "lang", "part")
        .onto(counts)
        .withColumn("p", rule.share("count", "total"))
        .withColumn("q", rule.share("lang_count", "lang_total"))
    )
    overrepresented = freqs.filter("p > q").selectExpr(
        "lang", "source", "string(term) AS item", "(p - q) * (p - q) DIV q AS value"
    )
    top_terms = _rank_items(overrepresented, "term").filter(
        col("rank") <= rule.top_terms
    )
    return _rank_items(
        _compute_pairwise_divergences(sources, freqs, rule), "pair"
    ).union(top_terms)
