"""Per-key first and latest rows, as aggregates rather than windows.

`min_by`/`max_by` over a struct aggregate partially before the shuffle, so a
key holding a large share of the rows sends one partial row per task instead
of all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sortable(c: str, nulls_last: bool, descending: bool) -> list[Column]:
    """Columns that order a value: a NULL flag first, then the value."""
    col = F.col(c)
    if descending:
        # Larger values first; NULL counts as the lowest value.
        return [col.isNotNull(), col]
    return [col.isNull(), col] if nulls_last else [col.isNotNull(), col]


def first_per_key(df: DataFrame, key: list[str], order: list[str], attrs: list[str]) -> DataFrame:
    """One row per key: the attributes of the row first in `order`.

    Ascending order with NULLs last in each order column, then the attribute
    values in column order, NULLs last.  NULL attributes are kept as they are.
    """
    sort_parts: list[Column] = []
    for c in order + attrs:
        sort_parts += _sortable(c, nulls_last=True, descending=False)
    sort_key = F.struct(*[p.alias(f"_s{i}") for i, p in enumerate(sort_parts)])
    payload = F.struct(*[F.col(c) for c in order + attrs])
    return df.groupBy(*key).agg(F.min_by(payload, sort_key).alias("_first")).select(
        *key, *[F.col("_first")[c].alias(c) for c in order + attrs]
    )


def latest_per_key(df: DataFrame, key: list[str], order: list[str], attrs: list[str]) -> DataFrame:
    """One row per key: the row last in `order` (descending, NULL lowest in each column)."""
    sort_parts: list[Column] = []
    for c in order:
        sort_parts += _sortable(c, nulls_last=False, descending=True)
    sort_key = F.struct(*[p.alias(f"_s{i}") for i, p in enumerate(sort_parts)])
    payload = F.struct(*[F.col(c) for c in order + attrs])
    return df.groupBy(*key).agg(F.max_by(payload, sort_key).alias("_last")).select(
        *key, *[F.col("_last")[c].alias(c) for c in order + attrs]
    )
