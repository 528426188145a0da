"""Row generators: operators that emit zero, one or several rows per input row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_rows(df: DataFrame, keep: Sequence[str], rules: Sequence[tuple[str, Column, Column]],
               label_name: str = "label", value_name: str = "value") -> DataFrame:
    """One output row per matching rule, so a row can yield none, one or several.

    Each rule is ``(label, value, condition)``. Unlike a ``when`` chain, which
    keeps only the first match, every matching rule produces its own row. The
    rows are generated inside the same stage, with no shuffle.
    """
    candidates = F.array(*[
        F.struct(
            F.lit(label).alias(label_name),
            value.alias(value_name),
            F.coalesce(condition, F.lit(False)).alias("hit"),
        )
        for label, value, condition in rules
    ])
    matched = F.filter(candidates, lambda r: r["hit"])
    return df.select(*keep, F.inline(matched)).drop("hit")
