"""Parses a column of CSV text into records and fields, entirely in the JVM.

Spark's CSV reader applies the first file's header to every file, so it cannot read a set of files
with differing column orders. The supported dialect has an optional byte order mark, LF or CRLF
line endings, and double-quoted fields that may contain commas, line breaks and doubled quotes.
Empty lines are skipped, and backslash is not an escape character.

Arguments are column names or SQL expressions.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, array_join, expr, lit

# A file's records are distributed across tasks in chunks of this size before parsing.
_RECORDS_PER_CHUNK = 1024

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN}?+)?+{_UNQUOTED_PATTERN}"
_RECORD_PATTERN = rf"(?!\r?\n|\r?\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_CLOSED_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!")){_UNQUOTED_PATTERN}'


def strip_bom_sql(text: str) -> str:
    """Return SQL that strips a leading byte order mark from the text."""
    return f"IF(startswith({text}, '\N{BYTE ORDER MARK}'), substr({text}, 2), {text})"


def split_records(text: str) -> Column:
    """Split the text into an array of records, starting with the header."""
    return expr(f"regexp_extract_all({strip_bom_sql(text)}, r'{_RECORD_PATTERN}', 0)")


def has_balanced_quotes(record: str) -> Column:
    """Check that every quoted field in the record is closed. Truncated files can fail this check."""
    return expr(
        rf"{record} RLIKE r'^{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z'"
    )


def raw_fields_sql(record: str) -> str:
    """Return SQL that splits the record into fields without unquoting them."""
    return f"""IF(contains({record}, '"'),
        regexp_extract_all(concat(',', {record}), r',({_FIELD_PATTERN})'), split({record}, ','))"""


def _unquote_sql(field: str) -> str:
    inner_sql = rf"""regexp_replace({field}, r'^"((?:[^"]++|"")*+)"?', '$1')"""
    return f"""IF(startswith({field}, '"'), replace({inner_sql}, '""', '"'), {field})"""


def parse_header(text: str) -> Column:
    """Parse the text's first record into an array of column names."""
    header_sql = f"regexp_extract({strip_bom_sql(text)}, r'{_RECORD_PATTERN}', 0)"
    return expr(
        f"transform({raw_fields_sql(header_sql)}, name -> {_unquote_sql('name')})"
    )


def find_missing_columns(header: str, required_columns: Iterable[str]) -> Column:
    """Return the required columns missing from ``header`` as a sorted, comma-separated string."""
    return array_join(array_except(lit(sorted(required_columns)), header), ",")


def field_value_sql(fields: str, position: str) -> str:
    """Return SQL for the unquoted value at a 1-based position in a ``raw_fields_sql`` array.

    Empty or missing fields evaluate to null.
    """
    return f"nullif({_unquote_sql(f'get({fields}, int({position}) - 1)')}, '')"


def repartition_file_rows(df: DataFrame, row_number_col: str) -> DataFrame:
    """Repartition by ``file_path`` and chunk of row numbers to avoid skew from large files.

    Rows read from file splits (those with a ``piece`` column) are already distributed and are
    returned unchanged.
    """
    if "piece" in df.columns:
        return df
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        num_partitions, "file_path", expr(f"{row_number_col} DIV {_RECORDS_PER_CHUNK}")
    )
