"""Helpers for joining filter results and statistics back onto documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, struct, xxhash64

from arearisk.operators.components import find_component_roots
from arearisk.operators.skew import LookupTable
from arearisk.runtime import materialise
from arearisk.schema import unique_column_name

# Tables below this size are broadcast to avoid shuffling the texts. Larger tables use a shuffle
# join in which hot keys are salted.
BROADCAST_BYTES = 48 << 20


def lookup_of(table: DataFrame, key: str) -> LookupTable:
    """Build a ``LookupTable`` on ``key``, measuring its size to choose the join strategy."""
    return LookupTable(table, [key], BROADCAST_BYTES)


def join_table(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table onto rows whose join key may be skewed."""
    return lookup_of(table, key).onto(rows, how)


def with_lookup_column(
    rows: DataFrame, key: Column, table: DataFrame, known_keys: DataFrame | None = None
) -> tuple[DataFrame, str]:
    """Add a lookup column under a non-conflicting name, and return the DataFrame and that name.

    ``table`` has two columns: unique keys and their values. The new column holds the value for the
    row's key, or null if there is no match. Struct keys match even when their fields are null.

    ``known_keys`` is an optional single-column DataFrame of the rows' keys from an earlier pass. If
    given, it is used to detect hot keys, which avoids a scan of the texts.
    """
    key_col, value_col = (
        unique_column_name(rows.columns, base) for base in ("key", "value")
    )
    keys_df = None if known_keys is None else known_keys.toDF(key_col)
    lookup = lookup_of(table.toDF(key_col, value_col), key_col)
    return (
        lookup.onto(rows.withColumn(key_col, key), "left", keys_df).drop(key_col),
        value_col,
    )


def document_key() -> Column:
    """Return a key that distinguishes documents with null or reused ids. Sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )


def assign_group_leaders(variants: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the variants that are duplicated or have an edge, each with its group's ``leader``.

    Each variant has a ``node``, a row count (``rows``) and its ``first`` row. Each edge connects
    ``node`` to ``other``. The leader is the minimum ``first`` in the connected component.
    """
    members = materialise(
        join_table(variants, find_component_roots(edges, BROADCAST_BYTES), "node")
        .filter("rows > 1 OR root IS NOT NULL")
        .withColumn("root", coalesce("root", "node"))
    )
    return join_table(
        members, members.groupBy("root").agg(F.min("first").alias("leader")), "root"
    )
