"""Mix sources to target weights by upsampling or downsampling their documents.

Sizes are summed per source and a budget is allocated by weight. A source's sampling rate is its
target divided by its size. Each document is emitted floor(rate) times, plus once more if a hash of
its id is below the rate's fractional part, so sampling is deterministic across reruns and task
retries. Only built-in Spark functions are used.

Null text has size 0, and a null source is treated like any other source. A source with no words or
no positive weight gets no allocation. Duplicate rows each count towards the size and are sampled
identically; a row with a null id is sampled by its text. Very long texts are counted and repeated
in full. Other columns are preserved regardless of name, and empty input gives empty output.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from arearisk.llm.joins import with_lookup_column
from arearisk.llm.quality import WORD_PATTERN
from arearisk.runtime import materialise, materialise_with_metrics

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Number of low bits in ``monotonically_increasing_id`` that hold the row index within a partition.
_ROW_INDEX_BITS = 33


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings.

    ``budget`` is the total target size as a multiple of the corpus size. ``most_repeats`` caps the
    sampling rate of each source.
    """

    weights: WeightFunction
    budget: float = 1.0
    most_repeats: float = 4.0
    seed: int = 42


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [when(col("source").eqNullSafe(name), w) for name, w in weights.items()]
        return sources.withColumn("weight", coalesce(*cases, lit(default)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, with the null source last.

    Sources are numbered within their sorted partitions to avoid moving them all to a single task.
    """

    def add_weights(sources: DataFrame) -> DataFrame:
        sorted_sources = sources.orderBy(asc_nulls_last("source"))
        indexed = materialise(
            sorted_sources.withColumn("place", monotonically_increasing_id())
        )
        partition_id = shiftright("place", _ROW_INDEX_BITS).cast("int")
        counts = dict(indexed.groupBy(partition_id).count().collect())
        offsets = accumulate(
            (counts.get(p, 0) for p in range(max(counts, default=0))), initial=0
        )
        rank = lit(list(offsets))[partition_id] + col("place") % (1 << _ROW_INDEX_BITS)
        weight = lit([float(w) for w in weights])[(rank % len(weights)).cast("int")]
        return indexed.withColumn("weight", weight).drop("place")

    return add_weights


def word_count() -> Column:
    """Return the number of words in ``text``, which is used as the document size."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return the ``source_size``, ``weight``, ``target`` and ``rate`` of each ``source``.

    ``sizes`` has a ``source`` and a ``size`` per document. Budget in excess of a source's cap is
    redistributed to the other sources by weight, iterating until none exceeds its cap.
    """
    totals = materialise(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    weighted = config.weights(totals).withColumn(
        "weight", expr("greatest(double(weight), 0D)")
    )
    sources, metrics = materialise_with_metrics(
        weighted, size="coalesce(sum(source_size), 0)"
    )
    cap = float(config.most_repeats) * col("source_size")
    scale = 0.0
    while True:
        is_capped = scale * col("weight") >= cap
        capped_total, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_scale = (
            (config.budget * metrics["size"] - capped_total) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_scale <= scale:
            break
        scale = next_scale
    sources = sources.withColumn("target", least(scale * col("weight"), cap))
    return sources.withColumn(
        "rate", expr("coalesce(try_divide(target, source_size), 0D)")
    )


def _deterministic_uniform(seed: int) -> Column:
    """Return a uniform value in [0, 1) that is deterministic for each document and seed."""
    hashed = xxhash64(
        lit(seed), col("doc_id").cast("long"), when(isnull("doc_id"), col("text"))
    )
    return shiftrightunsigned(hashed, 11) / float(1 << 53)


def _compute_copy_count(rate: Column, random_value: Column) -> Column:
    return floor(rate) + (random_value < rate - floor(rate)).cast("long")


def _with_targets(df: DataFrame, targets: DataFrame) -> tuple[DataFrame, str]:
    lookup = targets.select(struct("source"), struct("source_size", "target", "rate"))
    return with_lookup_column(df, struct("source"), lookup)


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``size``, source size and target, words ``taken`` and ``copies``."""
    sizes = materialise(
        docs.select(
            "doc_id",
            "source",
            word_count().alias("size"),
            _deterministic_uniform(config.seed).alias("draw"),
        )
    )
    joined, target_col = _with_targets(sizes, compute_source_targets(sizes, config))
    copies = _compute_copy_count(col(target_col).rate, col("draw"))
    return joined.select(
        "doc_id",
        "size",
        f"{target_col}.source_size",
        f"{target_col}.target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, with each row unchanged and repeated as ``plan_mix`` specifies."""
    targets = compute_source_targets(
        docs.select("source", word_count().alias("size")), config
    )
    joined, target_col = _with_targets(docs, targets)
    copies = _compute_copy_count(
        col(target_col).rate, _deterministic_uniform(config.seed)
    ).cast("int")
    return joined.withColumn(target_col, explode(array_repeat(lit(True), copies))).drop(
        target_col
    )
