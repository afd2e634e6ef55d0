"""Strict parsing of response bodies into a file status and raw complaint columns.

A body is a JSON array of *hits*, each holding one complaint as an object under ``_source``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    col,
    concat,
    expr,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    when,
    zeroifnull,
)

# Maps raw column names to source field names, where they differ.
RENAMED_FIELDS = {
    "consumer_complaint_narrative": "complaint_what_happened",
    "company_response_to_consumer": "company_response",
    "timely_response": "timely",
}

# String forms of true and the falsy JSON values. A JSON string can produce the same text.
_AMBIGUOUS_TEXTS = "'true', 'false', '0', '[]', '{}'"

# Random token that no body can predict. Used to validate the parsing envelope and to tag floats.
_SENTINEL = f"x{uuid.uuid4().hex}"

# Spark parses numbers with a fraction or exponent as doubles. The second pattern finds them, skipping JSON strings.
_POSSIBLE_FLOAT_PATTERN = r"[:,\[]\s*+-?\d++[.eE][+-]?\d"
_NEXT_FLOAT_PATTERN = (
    r"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)"""
)

# Matches parsed values that Spark may have reformatted: floats, numbers that overflow a double, arrays and objects.
_POSSIBLY_REFORMATTED_PATTERN = r'^(?:-?\d++[.eE][\d.eE+-]++\z|["\[{])'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def member_of(column: str) -> str:
    """Return the source field name for a raw column."""
    return RENAMED_FIELDS.get(column, column)


def parse_bodies(
    files_df: DataFrame, columns: Sequence[str], exact_fractions: bool = True
) -> DataFrame:
    """Add each file's ``status`` and, for valid files, ``hits``: an array of structs of the raw ``columns``.

    Valid files are 'ok' or 'empty' (null or no hits). Invalid files are 'no_body', 'bad_json', 'not_array'
    or 'bad_hit' (a hit without a ``_source`` object). Missing, null and falsy fields become '', true
    becomes 'True', and other non-string values become their JSON text, with floats in their original
    format. Fields outside ``columns`` are validated but not decoded, so requesting fewer columns is cheaper.
    If ``exact_fractions`` is False, floats are formatted as doubles, which avoids a regex scan of every body.
    """
    envelope = col("envelope")
    has_sentinel = get(get(envelope[_SENTINEL], 1), 0)["_source"][
        member_of(columns[0])
    ].eqNullSafe(_SENTINEL)
    parsed_df = files_df.withColumn(
        "envelope",
        _parse_envelope(_hits_type(columns, "string"), _sentinel_hit_json(columns[0])),
    )
    parsed_df = parsed_df.withColumns(
        {
            "fits": _is_intact(envelope) & has_sentinel,
            "sources": get(envelope[_SENTINEL], 0)["_source"],
        }
    )
    parsed_df = parsed_df.withColumn("status", _file_status())
    if exact_fractions:
        exact_sources = when(
            _may_contain_floats(columns), _parse_sources_preserving_floats(columns)
        )
        parsed_df = parsed_df.withColumn(
            "sources", exact_sources.otherwise(col("sources"))
        )
    hits = when(col("status") == "ok", _to_raw_structs(columns)).when(
        col("status") == "empty", array()
    )
    return parsed_df.withColumn("hits", hits).drop("envelope", "fits", "sources")


def _hits_type(columns: Sequence[str], value_type: str) -> str:
    fields = ", ".join(f"{member_of(column)}: {value_type}" for column in columns)
    return f"array<struct<_source: struct<{fields}>>>"


def _sentinel_hit_json(column: str) -> str:
    return f'[{{"_source":{{"{member_of(column)}":"{_SENTINEL}"}}}}]'


def _parse_envelope(body_type: str, sentinel_json: str) -> Column:
    """Parse the body as the first of two array elements. The second is ``sentinel_json``, of the same type.

    Spark stops after the first JSON value and ignores trailing content. The sentinel is second only if the body
    is exactly one complete value: a body that closes the array early cannot forge the sentinel or the array's key.
    """
    envelope = concat(lit(f'{{"{_SENTINEL}":['), "body", lit(f",{sentinel_json}]}}"))
    return from_json(
        envelope,
        f"{_SENTINEL} array<{body_type}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )


def _is_intact(envelope: Column) -> Column:
    return envelope["unreadable"].isNull() & array_size(envelope[_SENTINEL]).eqNullSafe(
        2
    )


def _file_status() -> Column:
    """Classify each file. Only bodies that don't match the schema are parsed again, as arbitrary JSON."""
    body = col("body")
    matches_schema = col("fits")
    # Bind the envelope to a lambda variable so that it is parsed once for all checks.
    text_envelope = array(_parse_envelope("string", f'"{_SENTINEL}"'))
    is_json = forall(
        text_envelope,
        lambda envelope: _is_intact(envelope)
        & get(envelope[_SENTINEL], 1).eqNullSafe(_SENTINEL),
    )
    return (
        when(matches_schema & (zeroifnull(array_size("sources")) == 0), "empty")
        .when(matches_schema & forall("sources", isnotnull), "ok")
        .when(body.isNull() | body.rlike(r"^[ \t\n\r]*\z"), "no_body")
        .when(~is_json, "bad_json")
        .when(body.rlike(r"^[ \t\n\r]*\["), "bad_hit")
        .otherwise("not_array")
    )


def _all_values_sql(columns: Sequence[str]) -> str:
    """Return SQL that concatenates all values in a file's ``sources`` into one array."""
    value_arrays = ", ".join(f"sources.{member_of(column)}" for column in columns)
    return f"concat({value_arrays})"


def _may_contain_floats(columns: Sequence[str]) -> Column:
    """Flag possible floats. Also checks decoded values, as times, narratives and unused fields can match in the body."""
    has_candidate_value = expr(
        f"exists({_all_values_sql(columns)}, text -> text RLIKE r'{_POSSIBLY_REFORMATTED_PATTERN}')"
    )
    return (
        (col("status") == "ok")
        & col("body").rlike(_POSSIBLE_FLOAT_PATTERN)
        & has_candidate_value
    )


def _parse_sources_preserving_floats(columns: Sequence[str]) -> Column:
    """Reparse a valid file's ``sources`` with floats quoted to preserve their format. A zero becomes ''."""
    quoted_body = regexp_replace("body", _NEXT_FLOAT_PATTERN, f'$1"{_SENTINEL}$2"')
    tagged_float_pattern = (
        rf'^{_SENTINEL}(?:-?0(?:\.0+)?(?:[eE].*)?\z)?|"{_SENTINEL}([^"]*)"'
    )
    restored_fields = ", ".join(
        f"regexp_replace(text.{field}, r'{tagged_float_pattern}', '$1') AS {field}"
        for field in map(member_of, columns)
    )
    sources = from_json(quoted_body, _hits_type(columns, "string"))["_source"]
    return call_function(
        "transform", sources, expr(f"text -> struct({restored_fields})")
    )


def _to_raw_structs(columns: Sequence[str]) -> Column:
    """Convert a file's ``sources`` to structs of raw columns.

    Parsed as strings, 0 and "0" are identical. Files with such values are also parsed as variants to get the JSON types.
    """
    fields = {column: member_of(column) for column in columns}
    untyped_sql = ", ".join(
        f"coalesce(text.{field}, '') AS {column}" for column, field in fields.items()
    )
    typed_sql = ", ".join(
        f"""if(text.{field} IN ({_AMBIGUOUS_TEXTS}) AND schema_of_variant(typed.{field}) != 'STRING',
               if(text.{field} = 'true', 'True', ''),
               coalesce(text.{field}, '')) AS {column}"""
        for column, field in fields.items()
    )
    typed_sources = f"coalesce(from_json(body, '{_hits_type(columns, 'variant')}')._source, array())"
    return expr(
        f"""if(arrays_overlap({_all_values_sql(columns)}, array({_AMBIGUOUS_TEXTS})),
               zip_with(sources, {typed_sources}, (text, typed) -> struct({typed_sql})),
               transform(sources, text -> struct({untyped_sql})))"""
    )
