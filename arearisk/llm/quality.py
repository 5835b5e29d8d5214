"""Quality filters with thresholds learned per language and source.

Metrics are computed for every document and aggregated into quantile sketches. Each group's
thresholds are derived from its sketches and joined back, so a code source or a language with long
words is not penalised for values that are typical of it. Only built-in Spark functions are used.

A null or empty text has no words and is rejected. A null language or source forms its own group.
Duplicate rows are each counted and get the same verdict, and rows that share an id, null or not,
are evaluated on their own content. Thresholds are inclusive. Long texts are not truncated. Other
columns are preserved regardless of their names, and empty input produces empty output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    inline_outer,
    lit,
    regexp_extract_all,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from arearisk.llm import quantile_sketch
from arearisk.llm.joins import document_key, join_table, lookup_of
from arearisk.runtime import materialise
from arearisk.schema import unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualitySignal:
    """A ratio, ``count / per``, checked for outliers above (or also below) its group's median.

    Thresholds scale with the group's spread: twice the distance from the median to the nearer
    quartile, which is robust even when a third of the group are duplicates of one bad document. A
    ``rare`` signal is zero for most documents and harmless at low values, so its spread is the
    distance from the median to the 99th percentile instead.

    ``noise`` is the assumed upper bound on the standard deviation of the count per unit of ``per``.
    For a proportion, where each unit contributes 0 or 1, the bound is 0.5.
    """

    name: str
    count: str
    per: str
    two_sided: bool = False
    rare: bool = False
    noise: float = 0.5


@dataclass(frozen=True)
class QualityConfig:
    """Settings for rejecting documents that are too short, too repetitive or outliers on a signal.

    A threshold lies ``spreads`` times the spread from the median. A short text can cross it by
    chance, so an outlier must also lie ``spreads`` of its own standard errors beyond the threshold.

    Each group's sketch is merged with its language's, weighted as ``language_documents`` documents.
    This shrinks small groups towards the language distribution and barely affects large ones.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    spreads: float = 4.0
    language_documents: float = 20.0
    signals: tuple[QualitySignal, ...] = (
        QualitySignal("word_length", "word_chars", "n_words", two_sided=True, noise=2),
        QualitySignal("symbols", "n_symbols", "n_words"),
        QualitySignal("capitals", "n_capitals", "word_chars"),
        QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", rare=True),
        QualitySignal("repeated_words", "n_repeat_words", "n_words", rare=True),
    )


def _filter_repeated_sql(items: str, value: str) -> str:
    """Build SQL that filters a sorted array to elements whose ``value`` (a SQL template) repeats."""
    current, previous, following = (
        value.format(item)
        for item in ("x", f"get({items}, i - 1)", f"get({items}, i + 1)")
    )
    return (
        f"filter({items}, (x, i) -> {current} = {previous} OR {current} = {following})"
    )


def _row_key() -> Column:
    return struct(document_key().alias("document"), "lang", "source")


def compute_document_metrics(docs: DataFrame, key: Column) -> DataFrame:
    """Return each row's quality counts and its ``key``, which includes the language and source.

    Repeated word trigrams are found by sorting within the row. Integers that pack each trigram's
    hash and position are sorted first; only the few resulting candidates are then sorted by text.
    """
    hashes_sql = """transform(slice(words, 1, greatest(size(words) - 2, 0)),
                          (w, i) -> shiftleft(xxhash64(w, words[i + 1], words[i + 2]), 32) | i)"""
    windows_sql = f"""transform(
        transform({_filter_repeated_sql("hashes", "shiftright({}, 32)")}, x -> int(x & 4294967295)),
        at -> struct(array_join(slice(words, at + 1, 3), ' ') AS phrase, at AS at))"""
    positions_sql = f"""transform({_filter_repeated_sql("windows", "{}.phrase")},
                            x -> array(x.at, x.at + 1, x.at + 2))"""
    return (
        docs.select(key.alias("key"), coalesce("text", lit("")).alias("text"))
        .withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("hashes", expr(f"sort_array({hashes_sql})"))
        .withColumn("windows", expr(f"sort_array({windows_sql})"))
        .selectExpr(
            "key",
            "bigint(size(words)) AS n_words",
            "bigint(length(array_join(words, ''))) AS word_chars",
            "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
            r"bigint(regexp_count(text, r'\p{Lu}')) AS n_capitals",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
            f"bigint(size(array_distinct(flatten({positions_sql})))) AS n_repeat_words",
        )
    )


def build_signal_sketches(metrics: DataFrame, rules: QualityConfig) -> DataFrame:
    """Build a quantile sketch for each ``signal`` by ``lang`` and ``source``."""
    signal_structs = [
        struct(lit(s.name).alias("signal"), try_divide(s.count, s.per).alias("value"))
        for s in rules.signals
    ]
    signal_values = metrics.select(
        "key.lang", "key.source", inline(array(*signal_structs))
    )
    return quantile_sketch.build_sketch(
        signal_values, ["lang", "source", "signal"], "value"
    )


def _blend_with_language_sketches(
    sketches: DataFrame, prior_weight: float
) -> DataFrame:
    """Merge each group's sketch with its language's, rescaled to ``prior_weight`` documents."""
    keys = ["lang", "source", "signal"]
    parent_key = struct("lang", "signal").alias("parent")
    language_sketches = (
        quantile_sketch.merge(sketches, ["lang", "signal"])
        .groupBy(parent_key)
        .agg(
            expr("collect_list((bucket, count)) AS buckets"),
            expr("sum(count) AS total"),
        )
    )
    groups = sketches.select(*keys, parent_key).distinct()
    priors = join_table(groups, language_sketches, "parent").selectExpr(
        "*", "inline(buckets)"
    )
    scaled = priors.withColumn("count", col("count") * prior_weight / col("total"))
    return quantile_sketch.merge(sketches.union(scaled.select(sketches.columns)), keys)


def thresholds(sketches: DataFrame, rules: QualityConfig) -> DataFrame:
    """Return the ``low`` and ``high`` thresholds of each ``signal`` by ``lang`` and ``source``."""
    keys = ["lang", "source", "signal"]
    levels = {"q1": 0.25, "q2": 0.5, "q3": 0.75, "top": 0.99}
    summary = quantile_sketch.quantiles(
        _blend_with_language_sketches(sketches, rules.language_documents), keys, levels
    )
    is_rare = col("signal").isin([s.name for s in rules.signals if s.rare])
    is_two_sided = col("signal").isin([s.name for s in rules.signals if s.two_sided])
    spread = when(is_rare, expr("top - q2")).otherwise(
        expr("2 * least(q3 - q2, q2 - q1)")
    )
    # The sketch cannot resolve a spread narrower than one bucket, so use that as the minimum.
    margin = rules.spreads * greatest(
        spread, 2 * quantile_sketch.RELATIVE_ERROR * col("q2")
    )
    return summary.select(
        *keys,
        when(is_two_sided, col("q2") - margin).otherwise(0.0).alias("low"),
        (col("q2") + margin).alias("high"),
    )


def _compute_base_metrics(
    docs: DataFrame, key: Column, rules: QualityConfig
) -> DataFrame:
    failed_sql = f"""n_words < {rules.least_words}
                 OR 100 * n_repeat_words > {rules.most_repeated_percent} * n_words"""
    return compute_document_metrics(docs, key).withColumn(
        "base_failed", expr(failed_sql)
    )


def _compute_thresholds(metrics: DataFrame, rules: QualityConfig) -> DataFrame:
    """Return one row per ``peers`` group, with a ``limits`` map from signal to thresholds."""
    sketches = materialise(
        build_signal_sketches(metrics.filter("NOT base_failed"), rules)
    )
    return (
        thresholds(sketches, rules)
        .groupBy(struct("lang", "source").alias("peers"))
        .agg(
            expr(
                "map_from_entries(collect_list(struct(signal, struct(low, high)))) AS limits"
            )
        )
    )


def _apply_thresholds(
    metrics: DataFrame, limits: DataFrame, rules: QualityConfig
) -> DataFrame:
    def flag_outlier(signal: QualitySignal) -> Column:
        bounds = col("limits")[signal.name]
        tolerance = try_divide(lit(rules.spreads * signal.noise), sqrt(signal.per))
        in_range = try_divide(signal.count, signal.per).between(
            bounds.low - tolerance, bounds.high + tolerance
        )
        return when(~in_range, signal.name)

    keyed_metrics = metrics.withColumn("peers", struct("key.lang", "key.source"))
    return (
        join_table(keyed_metrics, limits, "peers")
        .withColumn("outliers", array_compact(array(*map(flag_outlier, rules.signals))))
        .withColumn("kept", expr("NOT base_failed AND size(outliers) = 0"))
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept`` and outlier signals."""
    metrics = materialise(_compute_base_metrics(docs, _row_key(), rules))
    return _apply_thresholds(
        metrics, _compute_thresholds(metrics, rules), rules
    ).select("key.document.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers")


def filter_by_quality(
    docs: DataFrame, rules: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that pass the quality rules, unchanged.

    A verdict depends only on the row and its group's thresholds. If the rejected keys are too large
    to broadcast, the metrics are therefore recomputed to avoid shuffling the documents for a join.
    """
    metrics = materialise(_compute_base_metrics(docs, _row_key(), rules))
    limits = _compute_thresholds(metrics, rules)
    key_col = unique_column_name(docs.columns, "key")
    rejected_keys = (
        _apply_thresholds(metrics, limits, rules)
        .filter("NOT kept")
        .select(col("key").alias(key_col))
    )
    rejected_lookup = lookup_of(rejected_keys.distinct(), key_col)
    if rejected_lookup.is_broadcast:
        return rejected_lookup.onto(
            docs.withColumn(key_col, _row_key()), "left_anti"
        ).drop(key_col)
    # The generator stops the optimizer from inlining the metric expressions into each predicate.
    recomputed = _compute_base_metrics(docs, struct("*"), rules).select(
        inline_outer(array(struct("*")))
    )
    return _apply_thresholds(recomputed, limits, rules).filter("kept").select("key.*")
