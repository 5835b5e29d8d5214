"""Number and date parsing. Invalid values become null, regardless of ANSI mode or time zone.

Arguments are column names or SQL expressions.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    lit,
    timestamp_add,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ISO_TIMESTAMP_PATTERN = (
    rf"^ *({_ISO_DATE_PATTERN}(?:{_ISO_TIME_PATTERN}|(?= *\z)))(?:Z|[+-]\d\d:\d\d)? *\z"
)
_TWELVE_HOUR_PATTERN = (
    r"^ *(\d\d)/(\d\d)/(?!0000)(\d{4}) ((?:0[1-9]|1[0-2]):\d\d:\d\d) [AP]M *\z"
)
_SLASH_DATE_PATTERN = (
    r"^ *(\d\d?)/(\d\d?)/(?!0000)(\d{4})"
    r"(?: ((?:[01]\d|2[0-3])(?::[0-5]\d){1,2})| ((?:0[1-9]|1[0-2])(?::[0-5]\d){2}) [AP]M)? *\z"
)


def finite_or_null(value: str) -> Column:
    """Cast the value to double, replacing NaN and infinity with null."""
    return expr(f"IF(abs(double({value})) < double('inf'), double({value}), NULL)")


def parse_number(text: str) -> Column:
    """Parse a finite decimal number, or return null. Rejects Java literals such as ``1d`` or hex."""
    return expr(rf"""CASE WHEN {text} RLIKE r'^\s*{DECIMAL_PATTERN}\s*\z'
             THEN IF(abs(try_cast({text} AS double)) < double('inf'),
                     try_cast({text} AS double), NULL) END""")


def _parse_with_format(text: str, pattern: str) -> Column:
    """Parse with a datetime pattern as UTC, which avoids daylight saving gaps and overlaps."""
    instant = try_to_timestamp(
        expr(f"concat(trim({text}), '|Z')"), lit(f"{pattern}'|'X")
    )
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    timestamp_ntz = timestamp_add("MICROSECOND", unix_micros(instant), epoch)
    return when(year(timestamp_ntz).between(1, 9999), timestamp_ntz)


def parse_timestamp(text: str, formats: Sequence[str] = ()) -> Column:
    """Parse a local timestamp in ISO format or as ``MM/dd/yyyy hh:mm:ss AM``.

    A zone suffix is ignored, since incidents are counted by local month. Other text is trimmed and
    tried against ``formats``, which are Spark datetime patterns; the first valid date is used.
    """
    standard_timestamp = expr(rf"""CASE
            WHEN NOT contains({text}, '/') THEN
                try_cast(regexp_extract({text}, r'{_ISO_TIMESTAMP_PATTERN}', 1) AS timestamp_ntz)
            WHEN {text} RLIKE r'{_TWELVE_HOUR_PATTERN}' THEN
                try_cast(regexp_replace({text}, r'{_TWELVE_HOUR_PATTERN}', '$3-$1-$2 $4')
                         AS timestamp_ntz)
                + INTERVAL 12 HOURS * (int(contains({text}, 'PM')) - int(contains({text}, ' 12:')))
            END""")
    return coalesce(
        standard_timestamp, *(_parse_with_format(text, pattern) for pattern in formats)
    )


def parse_slash_date(text: str, day_first: bool) -> Column:
    """Parse a day-first or month-first ``a/b/yyyy`` date with an optional 12- or 24-hour time."""
    date_template = "$3-$2-$1" if day_first else "$3-$1-$2"
    half_day_offset = f"int(contains({text}, 'PM')) - int(contains({text}, ' 12:'))"
    return expr(
        f"""CASE WHEN contains({text}, '/') AND {text} RLIKE r'{_SLASH_DATE_PATTERN}' THEN
            try_cast(regexp_replace({text}, r'{_SLASH_DATE_PATTERN}', '{date_template} $4$5') AS timestamp_ntz)
            + INTERVAL 12 HOURS * IF(contains({text}, 'M'), {half_day_offset}, 0) END"""
    )


def prevent_recomputation(value: Column) -> Column:
    """Wrap the value in an optimizer barrier so a downstream filter does not re-evaluate it."""
    return explode(array(value))


def sql_doubles(values) -> str:
    """Format a number or nested lists of numbers as SQL doubles, at full precision."""
    if hasattr(values, "__len__"):
        return f"array({', '.join(map(sql_doubles, values))})"
    return (
        f"{float(values)!r}D" if math.isfinite(values) else f"double('{float(values)}')"
    )


def sql_map(entries: Mapping[int | str, object]) -> str:
    """Build a SQL map from integer or simple string keys and values that are SQL expressions."""
    return f"map({', '.join(f'{key!r}, {value}' for key, value in entries.items())})"
