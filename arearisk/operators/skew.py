"""Skew-resistant joins for data where a single key accounts for a large share of the rows.

Spark's adaptive skew handling does not apply when one side of a join is aggregated by the join
key, which is the usual case here. Instead, broadcast a small side, or otherwise salt the hot keys.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from arearisk.functions.values import sql_map
from arearisk.runtime import materialise_with_metrics
from arearisk.schema import quote_identifier, unique_column_name

# Maximum measured size of a broadcast table.
BROADCAST_BYTES = 128 << 20

# Key frequencies are counted in hash buckets: many per shuffle partition, but few enough that each
# input partition aggregates to a small table.
_BUCKETS_PER_TASK = 32
_MAX_BUCKETS = 1 << 16

# In a many-to-many join, a task pairs each row with at most about this many rows of the same key.
_ROWS_PER_BLOCK = 128


def _variable_bytes_sql(value: str, data_type: DataType) -> str:
    """Build SQL for a value's size in bytes beyond its fixed eight-byte slot."""
    if isinstance(data_type, StructType):
        field_sizes = [
            _variable_bytes_sql(
                f"{value}.{quote_identifier(field.name)}", field.dataType
            )
            for field in data_type
        ]
        return " + ".join([str(8 + 8 * len(field_sizes)), *field_sizes])
    if isinstance(data_type, ArrayType):
        element_size = _variable_bytes_sql("item", data_type.elementType)
        return f"coalesce(aggregate({value}, 16L, (total, item) -> total + 8 + {element_size}), 0)"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _variable_bytes_sql(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(8L + octet_length({value}), 0)"
    return "0"


def row_bytes_sql(rows: DataFrame) -> str:
    """Build SQL for a conservatively high estimate of a row's size in a broadcast table."""
    variable_sizes = [
        _variable_bytes_sql(quote_identifier(column.name), column.dataType)
        for column in rows.schema
    ]
    return " + ".join([str(32 + 8 * len(variable_sizes)), *variable_sizes])


def build_salt_exprs(
    rows: DataFrame, keys: str, other_keys: str, weighed: DataFrame | None = None
) -> tuple[str, str]:
    """Return two SQL expressions: one salts hot-key rows, the other explodes all of those salts.

    Apply the first to ``rows`` and the second to the other side of the join. A key is hot if its
    hash bucket exceeds one task's share of the rows. Only the bounded set of bucket counts is
    collected. The salt is a hash of the row's values and input partition ID, which spreads both the
    rows within a partition and duplicates across partitions, and is deterministic on task retry.

    ``weighed`` is a proxy for ``rows`` with a similar key distribution that is cheaper to count.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(num_partitions * _BUCKETS_PER_TASK, _MAX_BUCKETS)
    bucket_sql, other_bucket_sql = (
        f"pmod(hash({key}), {num_buckets})" for key in (keys, other_keys)
    )
    bucket_counts = dict(
        (rows if weighed is None else weighed)
        .groupBy(expr(bucket_sql))
        .count()
        .collect()
    )
    rows_per_task = sum(bucket_counts.values()) / num_partitions
    skew_threshold = max(rows_per_task, 4 * sum(bucket_counts.values()) / num_buckets)
    # Use twice as many salts as tasks needed, since several salts may hash to the same task.
    salt_counts = {
        bucket: math.ceil(2 * count / rows_per_task)
        for bucket, count in bucket_counts.items()
        if count > skew_threshold
    }
    if not salt_counts:
        return "0", "0"
    salt_counts_sql = sql_map(salt_counts)
    hashable_columns = [
        quote_identifier(name)
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    ]
    row_hash_sql = f"xxhash64({', '.join(hashable_columns)}, spark_partition_id())"
    return (
        f"int(pmod({row_hash_sql}, coalesce(try_element_at({salt_counts_sql}, {bucket_sql}), 1)))",
        f"explode(sequence(0, coalesce(try_element_at({salt_counts_sql}, {other_bucket_sql}), 1) - 1))",
    )


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], member_column: str
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, where output far exceeds input.

    Adaptive skew handling only considers input size, so a single task would process such a key.
    Its right-side rows are hashed into blocks by ``member_column``, and its left-side rows are
    replicated to every block.
    """
    block_counts_df = right.groupBy(*keys).agg(
        expr(f"int(ceil(count(*) / {_ROWS_PER_BLOCK})) AS blocks")
    )
    hot_keys_df, metrics = materialise_with_metrics(
        block_counts_df.filter("blocks > 1"), keys="count(*)"
    )
    if not metrics["keys"]:
        return left.join(right.hint("merge"), list(keys))
    block_lookup = LookupTable(hot_keys_df, keys)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_block(df: DataFrame, block_sql: str) -> DataFrame:
        blocked_df = block_lookup.onto(df, "left").selectExpr(
            "* EXCEPT (blocks)", f"{block_sql} AS block"
        )
        return blocked_df.repartition(num_partitions, *keys, "block")

    replicated_left = partition_by_block(
        left, "explode(sequence(0, coalesce(blocks, 1) - 1))"
    )
    blocked_right = partition_by_block(
        right, f"int(pmod(xxhash64({member_column}), coalesce(blocks, 1)))"
    )
    return replicated_left.join(blocked_right.hint("merge"), [*keys, "block"]).drop(
        "block"
    )


class SaltedDataFrame:
    """A DataFrame whose hot keys are detected once and reused across multiple salted joins.

    Key frequencies are counted in ``weighed`` if given, otherwise in ``rows``.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], weighed: DataFrame | None = None
    ):
        self._rows = rows
        self._keys = list(keys)
        dtypes = dict(rows.dtypes)
        cast_keys_sql = ", ".join(
            f"try_cast({quote_identifier(key)} AS {dtypes[key]})" for key in keys
        )
        self._dealt, self._listed = build_salt_exprs(
            rows, cast_keys_sql, cast_keys_sql, weighed
        )

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted ``rows.join(table, keys, how)``: an inner, left, semi or anti join."""
        salt_column = unique_column_name([*self._rows.columns, *table.columns], "salt")
        salted_df = self._rows.selectExpr("*", f"{self._dealt} AS {salt_column}")
        replicated_df = table.selectExpr("*", f"{self._listed} AS {salt_column}").hint(
            "merge"
        )
        return salted_df.join(replicated_df, [*self._keys, salt_column], how).drop(
            salt_column
        )


class LookupTable:
    """A lookup table for joins with DataFrames whose keys may be skewed.

    The table is materialised to measure its size, unless the caller passes an upper bound,
    ``most_bytes``, that is within the broadcast threshold.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        broadcast_bytes: int = BROADCAST_BYTES,
        most_bytes: float = math.inf,
    ):
        if most_bytes > broadcast_bytes:
            table, metrics = materialise_with_metrics(
                table, bytes=f"coalesce(sum({row_bytes_sql(table)}), 0)"
            )
            most_bytes = metrics["bytes"]
        self._table, self._keys = table, list(keys)
        self.is_broadcast = most_bytes <= broadcast_bytes

    def onto(
        self, rows: DataFrame, how: str = "inner", weighed: DataFrame | None = None
    ) -> DataFrame:
        """Run ``rows.join(table, keys, how)``: an inner, left, semi or anti join.

        A shuffle join first detects hot keys in ``weighed`` if given, otherwise in ``rows``.
        """
        if self.is_broadcast:
            return rows.join(broadcast(self._table), self._keys, how)
        return SaltedDataFrame(rows, self._keys, weighed).join(self._table, how)
