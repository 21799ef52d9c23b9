"""Source-wins upsert of one table into another, producing a new snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.firsts import latest_per_key


def upsert(target: DataFrame, source: DataFrame, key: list[str], order: list[str] | None = None) -> DataFrame:
    """Merge `source` into `target` on `key` (NULL matches NULL): source rows win, others stay.

    When `order` is given, only the latest source row per key takes part
    (descending in `order`, NULL lowest).  The result has the target's columns
    and is meant to be written as a new snapshot of the table.
    """
    cols = target.columns
    if order:
        attrs = [c for c in source.columns if c not in key and c not in order]
        source = latest_per_key(source, key, order, attrs)
    src = source.select(*cols)
    cond = reduce(lambda a, b: a & b, [target[k].eqNullSafe(src[k]) for k in key])
    kept = target.join(src.select(*key), cond, "left_anti")
    return kept.unionByName(src)
