"""Exact set membership using a Bloom filter cascade (Larisch et al., IEEE S&P 2017).

Level 1 stores the member keys, level 2 stores level 1's false positives within a known universe,
level 3 stores the members that are false positives of level 2, and so on until a level has no false
positives. A key in the universe is a member if the first level to reject it is even-numbered. The
membership test is a column expression, so it needs no join or shuffle.

The first level is sized to produce fewer false positives than there are members. The cascade thus
grows linearly with the member count and only logarithmically with the size of the universe.
"""

import json
import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_json,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from arearisk.runtime import materialise_with_metrics

_LATER_LEVEL_ERROR_RATE = 1 / 16


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter stored as 64-bit words, with hash seeds derived from ``depth``."""

    depth: int
    hashes: int
    words: list[int]

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, error_rate: float, depth: int
    ) -> "BloomLevel":
        """Build a filter for ``num_keys`` keys. Executors set the bits; only words are collected."""
        num_hashes = math.ceil(-math.log2(error_rate))
        level = cls(
            depth, num_hashes, [0] * math.ceil(num_keys * num_hashes / math.log(2) / 64)
        )
        bits_df = keys_df.select(explode(array(*level._bits(col("key")))).alias("bit"))
        words_df = bits_df.groupBy(expr("bit DIV 64")).agg(
            expr("bit_or(shiftleft(1L, bit % 64))")
        )
        for word_index, word in words_df.collect():
            level.words[word_index] = word
        return level

    def _bits(self, key: Column) -> list[Column]:
        num_bits = lit(64 * len(self.words))
        seeds = range(self.depth << 8, (self.depth << 8) + self.hashes)
        return [pmod(xxhash64(lit(seed), key), num_bits) for seed in seeds]

    def admits(self, key: Column) -> Column:
        """Return whether the filter might contain the key, i.e. all of the key's bits are set."""
        words = from_json(lit(json.dumps(self.words)), "array<bigint>")

        def is_set(bit: Column) -> Column:
            return (
                getbit(words[shiftright(bit, 6).cast("int")], (bit % 64).cast("int"))
                == 1
            )

        return reduce(and_, map(is_set, self._bits(key)))


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact for keys in the universe it was built from."""

    levels: tuple[BloomLevel, ...]

    @classmethod
    def of(
        cls, members_df: DataFrame, universe_df: DataFrame, universe_size: int
    ) -> "BloomCascade":
        """Build a cascade from the ``key`` column of both DataFrames, which may contain duplicates.

        ``universe_size`` only needs to be a rough upper bound.
        """
        included_df, metrics = materialise_with_metrics(
            members_df.select("key").distinct(), keys="count(*)"
        )
        if not metrics["keys"]:
            return cls(())
        first_error_rate = min(
            _LATER_LEVEL_ERROR_RATE, metrics["keys"] / max(universe_size, 1)
        )
        levels = [BloomLevel.of(included_df, metrics["keys"], first_error_rate, 0)]
        positives_df = (
            universe_df.select("key").filter(levels[0].admits(col("key"))).distinct()
        )
        false_positives_df, metrics = materialise_with_metrics(
            positives_df.join(included_df, "key", "left_anti"), keys="count(*)"
        )
        while metrics["keys"]:
            levels.append(
                BloomLevel.of(
                    false_positives_df,
                    metrics["keys"],
                    _LATER_LEVEL_ERROR_RATE,
                    len(levels),
                )
            )
            positives_df = included_df.filter(levels[-1].admits(col("key")))
            included_df, (false_positives_df, metrics) = (
                false_positives_df,
                materialise_with_metrics(positives_df, keys="count(*)"),
            )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member. Keys outside the universe may be false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.admits(key) & ~is_member
        return is_member
