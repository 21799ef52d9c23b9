"""Dense surrogate keys, assigned in parallel and repeatably.

Each row goes to a numbering bucket chosen by a hash of its natural key, and
is numbered inside its bucket in natural-key order.  Each bucket's row count
gives its offset; a row's key is

    base + rows in earlier buckets + position in its bucket + 1

Bucket and position are functions of the data alone, so the keys do not
depend on how Spark partitions or coalesces the work, and loading the same
rows again issues the same keys.  The only single-task step runs over one row
per bucket, a size bounded by the bucket count, never by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Numbering buckets.  Fixed, not taken from session settings, so that a batch
# loaded again under another configuration receives the same keys.  Tables
# that grow with the user base use the larger count to number in more tasks.
NUMBERING_BUCKETS = 64
LARGE_NUMBERING_BUCKETS = 1024


def with_surrogate_keys(
    df: DataFrame,
    natural_key: list[str],
    key_col: str,
    base: DataFrame | int = 0,
    num_partitions: int | None = None,
    group_col: str | None = None,
) -> DataFrame:
    """Add `key_col` numbering the rows base+1, base+2, ... without gaps.

    natural_key: columns that are unique per row (NULLs allowed).
    base: the largest key already issued, as an int or a one-row, one-column
      DataFrame (for example the maximum of the stored dimension).
    num_partitions: numbering buckets (default NUMBERING_BUCKETS); a given
      count always yields the same keys.  The offsets table holds one row per
      bucket and group.
    group_col: optional ordered group (such as a load batch).  Groups are
      numbered one after another in ascending order, each exactly as if it
      were numbered alone after all earlier groups.
    """
    spark = df.sparkSession
    n = num_partitions or NUMBERING_BUCKETS
    grp = F.col(group_col) if group_col else F.lit(0)
    tagged = df.withColumn("_grp", grp).withColumn(
        "_pid", F.pmod(F.xxhash64(*[F.col(k) for k in natural_key]), F.lit(n))
    )
    order = [F.col(k).asc_nulls_first() for k in natural_key]
    numbered = tagged.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_grp", "_pid").orderBy(*order)) - 1
    )
    runs = numbered.groupBy("_grp", "_pid").agg(F.count(F.lit(1)).alias("_n"))
    grp_type = runs.schema["_grp"].dataType
    if isinstance(base, int):
        base_row = spark.range(1).select(
            F.lit(None).cast(grp_type).alias("_grp"), F.lit(-1).cast("long").alias("_pid"), F.lit(base).cast("long").alias("_n")
        )
    else:
        base_row = base.select(
            F.lit(None).cast(grp_type).alias("_grp"),
            F.lit(-1).cast("long").alias("_pid"),
            F.coalesce(F.col(base.columns[0]), F.lit(0)).cast("long").alias("_n"),
        )
    # One row per (group, bucket): bounded by groups x buckets, not by rows.
    prefix = Window.orderBy(F.col("_grp").asc_nulls_first(), "_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        runs.unionByName(base_row)
        .withColumn("_off", F.coalesce(F.sum("_n").over(prefix), F.lit(0)))
        .where(F.col("_pid") >= 0)
        .select("_grp", "_pid", "_off")
    )
    out = numbered.join(F.broadcast(offsets), ["_grp", "_pid"], "inner")
    key = F.col("_off") + F.col("_pos") + 1
    return out.withColumn(key_col, key.cast("long")).drop("_pid", "_pos", "_off", "_grp")


def max_key(dim: DataFrame, key_col: str) -> DataFrame:
    """One-row frame with the largest key of a dimension (NULL when empty)."""
    return dim.agg(F.max(F.col(key_col)).cast("long").alias("_max"))
