"""Generic row operators: field projection, validation, flag and threshold filters.

The record parsers in :mod:`linewise.operators.records` are built for the
known log layouts; these helpers serve any other delimited or fixed-width
feed with the same rules (trailing separators dropped, positions kept,
invalid lines dropped or the job failed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.fields import field, java_trim, split_fields

DROP = "drop"
FAIL = "fail"


def project_fields(lines: DataFrame, separator: str, names: Sequence[str],
                   positions: Sequence[int] | None = None) -> DataFrame:
    """Cuts ``line`` on ``separator`` and names fields by 1-based position.

    Adds ``n_fields`` so callers can check arity; missing fields are NULL.
    Trailing separators are dropped first, inner empty fields kept.
    """
    parts = split_fields(F.coalesce(F.col("line"), F.lit("")), separator)
    positions = list(positions or range(1, len(names) + 1))
    return lines.select(
        "source_file",
        "line_no",
        "line",
        F.size(parts).alias("n_fields"),
        *[field(parts, p).alias(n) for n, p in zip(names, positions)],
    )


def fixed_width_fields(lines: DataFrame, spans: dict[str, tuple[int, int]], trim: bool = True) -> DataFrame:
    """Cuts ``line`` by 1-based ``(start, length)`` spans, trimming blanks by default."""
    text = F.coalesce(F.col("line"), F.lit(""))
    cut = {name: F.substring(text, start, length) for name, (start, length) in spans.items()}
    return lines.select("*", *[(java_trim(c) if trim else c).alias(n) for n, c in cut.items()])


def enforce_valid(parsed: DataFrame, on_invalid: str = DROP, flag: str = "is_valid") -> DataFrame:
    """Drops invalid lines, or with ``on_invalid="fail"`` fails the job on the first one.

    The check sits in a filter over every row, so column pruning cannot
    remove it; the error names the file and line.
    """
    valid = F.coalesce(F.col(flag), F.lit(False))
    if on_invalid == DROP:
        return parsed.where(valid)
    if on_invalid == FAIL:
        where = F.concat_ws(":", F.col("source_file"), F.col("line_no").cast("string"))
        return parsed.where(F.when(valid, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid line at "), where))))
    raise ValueError(f"on_invalid must be {DROP!r} or {FAIL!r}, got {on_invalid!r}")


def filter_flags(df: DataFrame, **flags: int) -> DataFrame:
    """Rows whose flag columns all equal the given values (``filter_flags(df, radio=1, skipped=1)``)."""
    condition: Column = F.lit(True)
    for name, value in flags.items():
        condition = condition & (F.col(name) == value)
    return df.where(condition)


def beyond(value: Column, above: float | None = None, below: float | None = None) -> Column:
    """Whether a double is strictly above and/or below a threshold; NaN and NULL never are."""
    condition = ~F.isnan(value)
    if above is not None:
        condition = condition & (value > above)
    if below is not None:
        condition = condition & (value < below)
    return F.coalesce(condition, F.lit(False))


def filter_threshold(df: DataFrame, column: str, above: float | None = None,
                     below: float | None = None) -> DataFrame:
    """Rows whose ``column`` is :func:`beyond` the thresholds; without any, only NaN and NULL go."""
    return df.where(beyond(F.col(column), above, below))


def having_at_least(aggregated: DataFrame, column: str, minimum: int | float) -> DataFrame:
    """Inclusive filter on an aggregate, applied once to final totals."""
    return aggregated.where(F.col(column) >= minimum)


def one_per_key(df: DataFrame, keys: Sequence[str], value: str, rank: Column | str | None = None) -> DataFrame:
    """Keeps one ``value`` per key: the one with the highest ``rank`` (default: the value itself).

    ``max_by`` is a partial aggregate, so a hot key never gathers its rows in
    one place; ties on rank are broken by the larger value, deterministically.
    """
    if rank is None:
        return df.groupBy(*keys).agg(F.max(value).alias(value))
    rank_col = F.col(rank) if isinstance(rank, str) else rank
    return df.groupBy(*keys).agg(F.max_by(F.col(value), F.struct(rank_col, F.col(value))).alias(value))
