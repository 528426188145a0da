"""Typed readers for any delimited, header-CSV or fixed-width text feed.

They apply the same strict rules as the log parsers: integers are a sign and
ASCII digits, decimals allow a point, an exponent or NaN, timestamps are
exactly ``yyyy-MM-dd HH:mm:ss`` (UTC) with a real date and time, strings are
kept as written. A field that does not parse makes its line invalid.

``on_invalid`` decides what happens to invalid lines: ``"drop"`` leaves them
out, ``"fail"`` stops the job at the first one, ``"keep"`` returns every line
with an ``is_valid`` flag (and the raw ``line``) so a caller can write a
quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linewise.functions.fields import (
    field,
    java_trim,
    parse_decimal,
    parse_integer,
    parse_utc_timestamp,
)
from linewise.operators.relational import DROP, FAIL, enforce_valid, project_fields
from linewise.sources.text_files import read_lines

KEEP = "keep"


def _schema(schema: str | T.StructType, spark: SparkSession) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def typed(text: Column, data_type: T.DataType) -> Column:
    """``text`` converted by the strict rules for ``data_type``; NULL when it does not parse."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return parse_integer(text, data_type.simpleString())
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return parse_decimal(text).cast(data_type)
    if isinstance(data_type, T.TimestampType):
        return parse_utc_timestamp(text)
    if isinstance(data_type, T.DateType):
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    raise TypeError(f"no strict text conversion for {data_type.simpleString()}")


def _finish(rows: DataFrame, names: Sequence[str], on_invalid: str) -> DataFrame:
    if on_invalid == KEEP:
        return rows.select("source_file", "line_no", "line", "is_valid", *names)
    if on_invalid not in (DROP, FAIL):
        raise ValueError(f"on_invalid must be 'drop', 'fail' or 'keep', got {on_invalid!r}")
    return enforce_valid(rows, on_invalid).select("source_file", "line_no", *names)


def _typed_fields(texts: dict[str, Column], schema: T.StructType, nullable_empty: bool) -> tuple[list, Column]:
    columns, valid = [], F.lit(True)
    for f in schema.fields:
        text = texts[f.name]
        if nullable_empty:
            # An empty or missing field is NULL, not an error.
            text = F.nullif(text, F.lit(""))
        value = typed(text, f.dataType)
        ok = (text.isNull() | value.isNotNull()) if nullable_empty else value.isNotNull()
        valid = valid & ok
        columns.append(value.alias(f.name))
    return columns, valid


def read_delimited(spark: SparkSession, path: str, separator: str, schema: str | T.StructType,
                   arity: int | None = None, on_invalid: str = DROP, fmt: str = "text") -> DataFrame:
    """Positional fields split on ``separator`` and typed by ``schema``.

    Trailing separators are dropped, inner empty fields keep their position.
    A line is valid with exactly ``arity`` fields (if given; otherwise at
    least as many as the schema has, extra fields ignored) and every field
    parsing to its type.
    """
    struct = _schema(schema, spark)
    lines = read_lines(spark, path, fmt)
    cut = project_fields(lines, separator, struct.fieldNames())
    n_fields = F.col("n_fields")
    columns, valid = _typed_fields({name: F.col(name) for name in struct.fieldNames()}, struct, nullable_empty=False)
    shape_ok = (n_fields == arity) if arity is not None else (n_fields >= len(struct.fields))
    rows = cut.select("source_file", "line_no", "line", (shape_ok & valid).alias("is_valid"), *columns)
    return _finish(rows, struct.fieldNames(), on_invalid)


def read_csv_with_header(spark: SparkSession, path: str, schema: str | T.StructType,
                         on_invalid: str = DROP, fmt: str = "text") -> DataFrame:
    """Comma-separated records, one header line per file skipped, no quoting.

    Every comma separates, positions are kept, missing or empty fields are
    NULL and fields beyond the schema are dropped; a non-empty field must
    parse to its type.
    """
    struct = _schema(schema, spark)
    lines = read_lines(spark, path, fmt).where(F.col("line_no") != 1)
    parts = F.split(F.coalesce(F.col("line"), F.lit("")), ",", -1)
    texts = {f.name: field(parts, i + 1) for i, f in enumerate(struct.fields)}
    columns, valid = _typed_fields(texts, struct, nullable_empty=True)
    rows = lines.select("source_file", "line_no", "line", valid.alias("is_valid"), *columns)
    return _finish(rows, struct.fieldNames(), on_invalid)


def read_fixed_width(spark: SparkSession, path: str, fields: dict[str, tuple[int, int, str]],
                     missing: dict[str, Sequence[float]] | None = None, min_length: int | None = None,
                     on_invalid: str = DROP, fmt: str = "text") -> DataFrame:
    """Fields cut by 1-based ``(start, length, type)``, blanks trimmed, typed strictly.

    ``missing`` names marker values per field that mean "not measured" and
    become NULL (e.g. ``{"t_max": [9999.0, -9999.0]}``). Lines shorter than
    ``min_length`` (default: the end of the last field) are invalid.
    """
    lines = read_lines(spark, path, fmt)
    text = F.coalesce(F.col("line"), F.lit(""))
    end = max(start + length - 1 for start, length, _ in fields.values())
    long_enough = F.length(text) >= (min_length or end)
    columns, valid = [], long_enough
    for name, (start, length, type_name) in fields.items():
        data_type = _schema(f"x {type_name}", spark).fields[0].dataType
        cut = java_trim(F.substring(text, start, length))
        value = typed(cut, data_type)
        valid = valid & value.isNotNull()
        for marker in (missing or {}).get(name, ()):
            value = F.when(value != F.lit(marker), value)
        columns.append(value.alias(name))
    rows = lines.select("source_file", "line_no", "line", valid.alias("is_valid"), *columns)
    return _finish(rows, list(fields), on_invalid)
