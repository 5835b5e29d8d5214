"""A mergeable quantile sketch stored as DataFrame rows: DDSketch (Masson et al., VLDB 2019).

Non-negative values are counted in logarithmically spaced buckets. Sketches merge by summing counts,
so the result is independent of partitioning and row order, and the sketches of separate crawls can
be stored and combined later. The range from 1e-6 to 1e9 needs fewer than 1,800 buckets, regardless
of the number of values.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, isnotnull, lit, log, when

RELATIVE_ERROR = 0.01
_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Values at or below this threshold share one bucket, which represents zero.
_ZERO_THRESHOLD = 1e-6
_ZERO_BUCKET = math.ceil(math.log(_ZERO_THRESHOLD, _GAMMA))


def build_sketch(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the ``count`` of the column's non-null values per key and ``bucket``."""
    bucket = ceil(log(_GAMMA, greatest(column, lit(_ZERO_THRESHOLD))))
    return df.filter(isnotnull(column)).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained sketches, or a union of sketches, into one sketch per key."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return each key's value ``count`` and named quantiles, accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = 2 * F.pow(lit(_GAMMA), "bucket") / (_GAMMA + 1)
    value = when(col("bucket") > _ZERO_BUCKET, bucket_value).otherwise(0.0)
    aggs = [
        F.min(when(col("reached") >= q, value)).alias(name)
        for name, q in levels.items()
    ]
    grouped = sketches.withColumn("reached", cdf).groupBy(*keys)
    return grouped.agg(F.sum("count").alias("count"), *aggs)
