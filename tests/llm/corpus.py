"""Small synthetic corpora and helpers for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from arearisk.runtime import create_literal_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "Value",
    "value_",
    "salt",
    "hits",
    "row",
    "best",
    "size",
    "count",
    "a.b`c",
)


def generate_text(seed: int, words: int, words_per_line: int = 20) -> str:
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 7)))
        for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + words_per_line])
        for i in range(0, words, words_per_line)
    )


def make_documents_df(spark, rows) -> DataFrame:
    """Build a DataFrame from texts (IDs start at 0) or (doc_id, text, lang, source) tuples."""
    records = [
        r if isinstance(r, tuple) else (i, r, "en", "web") for i, r in enumerate(rows)
    ]
    return create_literal_df(
        spark, [(*row, row[1] and len(row[1]) or 0) for row in records], SCHEMA
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1, 80), "en", "web"),
    (1, generate_text(1, 80), "en", "web"),
    (1, generate_text(2, 90), "en", "web"),
    (None, generate_text(3, 70), None, None),
    (None, generate_text(1, 80), "en", None),
    (-5, None, "en", "web"),
    (6, "", None, "empty"),
    (7, " \t\r\n\x0b\x0c\n", "en", "web"),
    (8, "One\x00 ΣWORD\u00a0İ \U0001f600\x1c\u2028x\r\n\r\n\u0085", "xx", "é"),
    (2**63 - 1, generate_text(4, 60_000), "en", "Web"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> list[tuple]:
    """Assert the schema and conflicting columns are unchanged; return sorted (doc_id, text)."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert all(row[-len(CONFLICTING_COLUMNS) :] == CONFLICTING_COLUMNS for row in rows)
    return sort_rows(row[:2] for row in rows)


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by repr so that nulls and mixed types are comparable."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def read_table_rows(sf_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{sf_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values(), strict=True))
