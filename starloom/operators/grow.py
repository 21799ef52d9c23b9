"""Insert-only dimension growth: add the natural keys a dimension lacks.

The batch's distinct keys are anti-joined with the stored members; what is
left gets new surrogate keys after the current maximum.  Stored members and
their keys never change, so replaying a batch adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import max_key, with_surrogate_keys
from starloom.operators.lookup import bounded_broadcast
from starloom.session import ensure_checkpoint_dir


def null_safe_anti_join(left: DataFrame, right: DataFrame, key: list[str], null_safe: list[str] | None = None) -> DataFrame:
    """Rows of `left` whose key has no match in `right`.

    Columns named in `null_safe` match NULL to NULL; the others use plain
    equality, so a NULL there never matches.
    """
    ns = set(null_safe or [])
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in key])
    conds: list[Column] = []
    for k in key:
        lc, rc = left[k], r[f"_r_{k}"]
        conds.append(lc.eqNullSafe(rc) if k in ns else lc == rc)
    cond = reduce(lambda a, b: a & b, conds)
    return left.join(r, cond, "left_anti")


def new_members(candidates: DataFrame, dim: DataFrame, key: list[str], null_safe: list[str] | None = None,
                large_dimension: bool = False) -> DataFrame:
    """Distinct candidate keys (with attributes) that `dim` does not hold yet.

    `candidates` must already be one row per key.  For a large dimension (one
    that grows with the user base) the stored members are first cut to the
    batch's candidate keys with a semi-join whose candidate side is broadcast
    after a size check, so the whole dimension is scanned but never shuffled.
    """
    if large_dimension:
        # Materialise the batch's candidates once (in the shared checkpoint
        # folder): the size check, the semi-join and the numbering all read them.
        ensure_checkpoint_dir(candidates.sparkSession)
        candidates = candidates.checkpoint(eager=True)
        keys_side = bounded_broadcast(candidates.select(*key))
        dim = null_safe_semi_join(dim.select(*key), keys_side, key, null_safe)
    return null_safe_anti_join(candidates, dim, key, null_safe)


def null_safe_semi_join(left: DataFrame, right: DataFrame, key: list[str], null_safe: list[str] | None = None) -> DataFrame:
    """Rows of `left` whose key has a match in `right` (NULL-safe on the named columns)."""
    ns = set(null_safe or [])
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in key])
    conds = [left[k].eqNullSafe(r[f"_r_{k}"]) if k in ns else left[k] == r[f"_r_{k}"] for k in key]
    return left.join(r, reduce(lambda a, b: a & b, conds), "left_semi")


def grow_dimension(
    dim: DataFrame,
    candidates: DataFrame,
    key: list[str],
    key_col: str,
    null_safe: list[str] | None = None,
    num_partitions: int | None = None,
    large_dimension: bool = False,
) -> DataFrame:
    """Rows to append to `dim`: unseen keys of `candidates`, with fresh surrogate keys.

    `candidates` holds one row per natural key plus any attributes, in the
    dimension's column names except `key_col`.
    """
    fresh = new_members(candidates, dim, key, null_safe, large_dimension)
    keyed = with_surrogate_keys(fresh, key, key_col, base=max_key(dim, key_col), num_partitions=num_partitions)
    return keyed.select(*dim.columns)


def grown(dim: DataFrame, added: DataFrame) -> DataFrame:
    """The dimension after growth: stored members followed by the new ones."""
    return dim.unionByName(added)
