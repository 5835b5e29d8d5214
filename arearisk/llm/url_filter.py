"""Apply allow and block rules to URLs using Bloom filter cascades instead of joins.

A rule has a host, a path and a verdict. It matches URLs on that host or its subdomains whose path
starts with the rule's path. Each URL is therefore expanded into a few (host suffix, path prefix)
lookup keys, and a rule matches if it equals one of them. One cascade, built over the keys of all
URLs, tests whether a key is a rule; a second, built over the rules, tests whether that rule blocks.
Only built-in Spark functions are used.

The longest rule takes precedence, with ties broken by host length; a rule listed as both allow and
block is treated as block. A URL that is null or lacks ``://`` has an empty host and path and matches
no rule. A rule without a host is ignored, and one without a path matches every path. Duplicate rows
get the same verdict, and very long URLs are handled like any others. Empty input produces empty
output, and an empty rule set matches no URLs.
"""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode_outer,
    flatten,
    greatest,
    isnull,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from arearisk.llm.bloom_cascade import BloomCascade
from arearisk.runtime import materialise, materialise_with_metrics
from arearisk.schema import unique_column_name

# The cascades are embedded in the query plan and take a few megabytes for this many rules. Larger
# rule sets are applied in multiple passes.
RULES_PER_PASS = 500_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MATCH_SCHEMA = "struct<length: int, host_length: int, rule: string, blocks: boolean>"


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _build_lookup_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build lookup keys from ``host`` and ``path``, only for the sizes that occur in the rules."""
    num_labels = size(split("host", r"\."))
    counts = F.filter(lit(label_counts).cast("array<int>"), lambda n: n <= num_labels)
    lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda n: n <= length("path")
    )

    def build_key(label_count: Column, path_length: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -label_count)
        return struct(suffix.alias("host"), left("path", path_length).alias("path"))

    return flatten(
        transform(counts, lambda n: transform(lengths, lambda m: build_key(n, m)))
    )


def _find_best_match(urls: DataFrame, url_count: int, rules: DataFrame) -> Column:
    """Return the highest-precedence matching rule for each URL, or null if none matches."""
    rule_count, label_counts, path_lengths = rules.selectExpr(
        "count(*)",
        r"collect_set(size(split(key.host, r'\.')))",
        "collect_set(length(key.path))",
    ).first()
    keys = _build_lookup_keys(label_counts, path_lengths)
    universe = urls.select(explode_outer(keys).alias("key")).dropna()
    rule_filter = BloomCascade.of(
        rules, universe, url_count * len(label_counts) * len(path_lengths)
    )
    block_filter = BloomCascade.of(rules.filter("verdict = 'block'"), rules, rule_count)

    def build_match(key: Column) -> Column:
        rule = concat(key.host, key.path)
        return struct(length(rule), length(key.host), rule, block_filter.contains(key))

    return array_max(transform(F.filter(keys, rule_filter.contains), build_match)).cast(
        _MATCH_SCHEMA
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to rows with a ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns; any verdict other than ``block`` means
    allow. Unmatched URLs get ``default``. Existing columns with the four output names are replaced.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    match_col = unique_column_name(pages.columns, "best")
    urls = pages.withColumns(
        {
            "host": _ascii_lower(host),
            "path": path,
            match_col: lit(None).cast(_MATCH_SCHEMA),
        }
    )
    key = struct(
        _ascii_lower(col("host")).alias("host"), coalesce("path", lit("")).alias("path")
    )
    rules, metrics = materialise_with_metrics(
        rules.filter("host <> ''").select(key.alias("key"), "verdict"), rules="count(*)"
    )
    num_passes = math.ceil(metrics["rules"] / rules_per_pass)
    url_count = pages.count()
    for pass_index in range(num_passes):
        urls = materialise(urls) if pass_index else urls
        pass_rules = rules.filter(pmod(xxhash64("key"), lit(num_passes)) == pass_index)
        urls = urls.withColumn(
            match_col,
            greatest(match_col, _find_best_match(urls, url_count, pass_rules)),
        )
    verdict = (
        when(isnull(match_col), default)
        .when(col(match_col).blocks, "block")
        .otherwise("allow")
    )
    return urls.withColumns({"rule": col(match_col).rule, "verdict": verdict}).drop(
        match_col
    )
