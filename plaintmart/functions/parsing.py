"""Parsers for raw string columns. They never raise on bad data: unparseable values become null.

The published staging view needs the same logic as SQL, so each rule is defined once in a ``*_sql``
function and wrapped as a ``Column`` for the jobs. All functions take column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Validate with a regex before casting: Spark's casts are more lenient than the feed's formats
# ('2024' casts to a date), and each failed cast incurs the overhead of an exception.
_INTEGER = r"^\s*+[+-]?[0-9]++\s*+\z"
_LEADING_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_id_sql(text: str) -> str:
    """Return the SQL expression for ``parse_id``."""
    return f"CASE WHEN {text} RLIKE r'{_INTEGER}' THEN try_cast({text} AS bigint) END"


def parse_day_sql(text: str) -> str:
    """Return the SQL expression for ``parse_day``."""
    return f"CASE WHEN {text} RLIKE r'{_LEADING_DATE}' THEN try_cast(left({text}, 10) AS date) END"


def is_yes_sql(text: str) -> str:
    """Return the SQL expression for ``is_yes``."""
    return f"(lower({text}) <=> 'yes')"


def filled_sql(text: str) -> str:
    """Return the SQL expression that ``all_non_empty`` applies to each column."""
    return f"({text} IS NOT NULL AND {text} != '')"


def parse_id(text: str) -> Column:
    """Parse an optional sign and ASCII digits as a bigint, allowing surrounding whitespace."""
    return expr(parse_id_sql(text))


def parse_day(text: str) -> Column:
    """Parse the first ten characters as a yyyy-MM-dd date, ignoring any time and offset."""
    return expr(parse_day_sql(text))


def is_yes(text: str) -> Column:
    """Return true for 'yes' (case-insensitive, not trimmed) and false for anything else, including null."""
    return expr(is_yes_sql(text))


def all_non_empty(*col_names: str) -> Column:
    """Check that no column is null or empty. Whitespace counts as non-empty, and the result is never null."""
    return expr(" AND ".join(map(filled_sql, col_names)))
