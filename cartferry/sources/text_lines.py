"""Parse and format the tab-separated lines used by database exports and bulk loads.

Spark's CSV reader and writer are not suitable: they cannot escape a tab or newline outside quotes, and
the reader does not report why it rejects a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from cartferry.functions.columns import any_of, first_matching_label
from cartferry.functions.text import NULL_MARKER, escape_field, unescape_field
from cartferry.functions.times import null_if_time_overflows, time_text
from cartferry.operators.layout import TEXT, TIME

_ZERO_TIME = "0000-00-00 00:00:00"

# Spark's casts alone would also accept padding, plus signs and many other timestamp formats.
_INTEGER_FORMAT = r"\A-?[0-9]+\z"
_TIME_FORMAT = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``raw_line`` into typed columns and add a ``reject_reason``. Malformed lines never raise.

    ``schema`` supports integer, string and timestamp columns and must start with the id. The reason is the
    first failed check among ``field_count``, ``bad_number``, ``missing_id`` and ``bad_time``; all parsed
    fields of a rejected line are null. An all-zero timestamp is treated as null.
    """
    raw_values = {
        name: F.nullif(F.get("_fields", index), F.lit(NULL_MARKER))
        for index, name in enumerate(schema.names)
    }
    integer_columns = [
        field.name for field in schema if isinstance(field.dataType, IntegralType)
    ]
    time_columns = [field.name for field in schema if field.dataType == TIME]
    reason = first_matching_label(
        {
            "field_count": F.size("_fields") != len(schema),
            "bad_number": any_of(
                raw_values[name].isNotNull() & F.isnull(name)
                for name in integer_columns
            ),
            "missing_id": F.isnull(schema.names[0]),
            "bad_time": any_of(
                (raw_values[name] != _ZERO_TIME) & F.isnull(name)
                for name in time_columns
            ),
        }
    )
    # Explode a one-element array so each line is split once; a plain alias would be inlined into later filters.
    return (
        lines.withColumn("_fields", F.explode(F.array(F.split("raw_line", "\t"))))
        .withColumns(
            {
                field.name: _parse_field(raw_values[field.name], field)
                for field in schema
            }
        )
        .withColumn("reject_reason", reason)
        .withColumns(
            {
                name: F.when(F.isnull("reject_reason"), F.col(name))
                for name in schema.names
            }
        )
        .drop("_fields")
    )


def _parse_field(raw_value: Column, field: StructField) -> Column:
    if field.dataType == TEXT:
        return unescape_field(raw_value)
    if field.dataType != TIME and not isinstance(field.dataType, IntegralType):
        raise ValueError(f"cannot read {field.simpleString()} from text")
    pattern = _TIME_FORMAT if field.dataType == TIME else _INTEGER_FORMAT
    return F.when(raw_value.rlike(pattern), raw_value.try_cast(field.dataType))


def format_lines(df: DataFrame) -> DataFrame:
    """Serialize each row into a single ``line`` column of escaped, tab-separated values."""
    fields = (
        F.coalesce(_format_field(field), F.lit(NULL_MARKER)) for field in df.schema
    )
    return df.select(F.concat_ws("\t", *fields).alias("line"))


def _format_field(field: StructField) -> Column:
    if field.dataType == TEXT:
        return escape_field(field.name)
    return (
        time_text(null_if_time_overflows(field.name))
        if field.dataType == TIME
        else F.col(field.name).cast("string")
    )
