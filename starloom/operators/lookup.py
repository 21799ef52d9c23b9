"""Key lookups: resolve natural values to surrogate keys with left joins.

A lookup never drops or duplicates fact rows: the dimension side is cut to
its key and id and holds one row per key.  A miss leaves a NULL key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimensions at or below this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast `df` only after checking that it holds at most `max_rows` rows.

    The check reads at most max_rows + 1 rows.  A larger frame is returned as
    is, and the join falls back to a shuffle.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def one_per_key(dim: DataFrame, columns: list[str], id_col: str) -> DataFrame:
    """The key columns and the smallest id of each key, so that a table holding a key twice never multiplies fact rows."""
    return dim.groupBy(*columns).agg(F.min(id_col).alias(id_col))


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    on: dict[str, str],
    id_col: str,
    as_col: str | None = None,
    null_safe: list[str] | None = None,
    broadcast: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Left-join `facts` to `dim`, adding `dim.id_col` (renamed `as_col`).

    on: fact column -> dimension column.  Columns in `null_safe` (dimension
    names) match NULL to NULL.  `broadcast` hints the dimension side; use it
    only for dimensions whose size is bounded.  `unique` says that `dim` comes
    from `one_per_key`.
    """
    ns = set(null_safe or [])
    keys = dim if unique else one_per_key(dim, list(on.values()), id_col)
    side = keys.select(*[F.col(d).alias(f"_d_{d}") for d in on.values()], F.col(id_col).alias(as_col or id_col))
    if broadcast:
        side = F.broadcast(side)
    conds: list[Column] = []
    for f, d in on.items():
        lc, rc = facts[f], side[f"_d_{d}"]
        conds.append(lc.eqNullSafe(rc) if d in ns else lc == rc)
    cond = reduce(lambda a, b: a & b, conds)
    joined = facts.join(side, cond, "left")
    return joined.drop(*[f"_d_{d}" for d in on.values()])
