"""Pair two comma-separated lists by position and emit one row per pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_pairs(df: DataFrame, names: str, amounts: str, name_out: str, amount_out: str) -> DataFrame:
    """One row per position of two comma-separated lists.

    The lists are split without trimming; the shorter one is padded with
    NULL; if either list is NULL the row yields nothing; an empty string is
    one empty element.  An event with n names and m amounts gives max(n, m)
    rows, each carrying `pair_index` (from 0).
    """
    zipped = F.arrays_zip(
        F.split(F.col(names), ",", -1).alias("n"),
        F.split(F.col(amounts), ",", -1).alias("a"),
    )
    rest = [c for c in df.columns]
    return (
        df.where(F.col(names).isNotNull() & F.col(amounts).isNotNull())
        .select(*rest, F.posexplode(zipped).alias("pair_index", "_pair"))
        .withColumn(name_out, F.col("_pair")["n"])
        .withColumn(amount_out, F.col("_pair")["a"])
        .drop("_pair")
    )
