"""Conditional updates to document text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, when


def with_edited_text(
    docs_df: DataFrame, condition: Column, new_text: Column
) -> DataFrame:
    """Set ``text`` to ``new_text`` where ``condition`` holds, and update ``n_chars`` if present.

    Other rows are unchanged, and every column keeps its data type and the case of its name.
    ``condition`` must not depend on the ``text`` column.
    """
    for name, value in (("text", new_text), ("n_chars", length("text"))):
        matching_cols = [
            col_name for col_name in docs_df.columns if col_name.lower() == name
        ]
        for col_name in [name] if name in matching_cols else matching_cols:
            cast_value = value.cast(docs_df.schema[col_name].dataType)
            docs_df = docs_df.withColumn(
                col_name, when(condition, cast_value).otherwise(col(col_name))
            )
    return docs_df
