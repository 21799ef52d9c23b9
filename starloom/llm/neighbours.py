"""Approximate nearest neighbours by counting collisions on single projections.

Each hash function is one random projection, kept as a sorted array.  A query
opens a window around its own projection in every array; windows widen step by
step, as if the data were hashed again with wider buckets.  Vectors that fall
into enough of the query's windows are verified on their original components.

Nearness is the inner product.  One more component makes all items equally
long, after which the largest inner product is the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.vectors import Scored, search_blocks, top

PROJECTIONS = 64
#: A vector is verified when it collides with the query in this share of the projections.
THRESHOLD = 0.75
#: Windows stop widening when this share of a block, and four times `k` vectors, have been verified.
VERIFIED = 0.12
#: First half-width of the windows as a share of the items' length, and its growth.
WIDTH, GROWTH = 1.0, 1.2


def projections(dims: int, seed: int) -> np.ndarray:
    """Random directions as columns, in sets that are orthogonal among themselves."""
    random = np.random.default_rng(seed)
    bases = [np.linalg.qr(random.standard_normal((dims, dims)))[0] for _ in range(-(-PROJECTIONS // dims))]
    return np.concatenate(bases, axis=1)[:, :PROJECTIONS] * np.sqrt(dims)


def count_collisions(
    queries: Scored, items: Scored, k: int, length: float, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query of a block: ids and inner products of the `k` best verified items, its own id left out."""
    ids, x = items
    n, dims = x.shape
    axes = projections(dims + 1, seed)
    rest = np.sqrt(np.maximum(length**2 - (x * x).sum(axis=1), 0))
    hashed = x @ axes[:-1] + rest[:, None] * axes[-1]
    order = np.argsort(hashed, axis=0, kind="stable").T.copy()
    arrays = np.take_along_axis(hashed.T, order, axis=1)
    # An item's place in a sorted array tells whether a window of that array holds it.
    places = np.empty(order.shape, np.min_scalar_type(n))
    np.put_along_axis(places, order, np.arange(n, dtype=places.dtype)[None], axis=1)
    query_ids, q = queries
    centres = q @ axes[:-1] * (length / np.linalg.norm(q, axis=1, keepdims=True))
    open_queries, width = np.arange(len(q)), WIDTH * length
    while len(open_queries):
        own = centres[open_queries].T
        left = np.stack([np.searchsorted(a, c - width) for a, c in zip(arrays, own, strict=True)], axis=1)
        right = np.stack([np.searchsorted(a, c + width, "right") for a, c in zip(arrays, own, strict=True)], axis=1)
        first, size = (w[:, :, None].astype(places.dtype) for w in (left, right - left))
        ended = np.zeros(len(open_queries), bool)
        for at, row in enumerate(open_queries):
            # Unsigned: a place before the window wraps round to one far behind it.
            inside = places - first[at] < size[at]
            close = np.flatnonzero(inside.view(np.uint8).sum(axis=0, dtype=np.uint8) >= THRESHOLD * PROJECTIONS)
            close = close[ids[close] != query_ids[row]]
            ended[at] = len(close) >= min(4 * k + VERIFIED * n, n - (ids == query_ids[row]).sum())
            if ended[at]:
                yield int(query_ids[row]), *top(ids[close], (x[close] * q[row]).sum(axis=1), k)
        open_queries = open_queries[~ended]
        width *= GROWTH


def nearest(items: DataFrame, queries: DataFrame, k: int = 20, seed: int = 11) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's `k` nearest items found, ties to the smaller id.

    Both tables have (id, vec) with finite components, not all zero.  score is the
    inner product of the original vectors in double precision.  An item with the
    query's own id is left out.  Every item is indexed; tests hold recall against
    brute force at 0.9 or more.  With fewer than `k` items all are returned.
    """
    squared = items.agg(F.max(F.aggregate("vec", F.lit(0.0), lambda s, v: s + v * v))).first()[0]
    length = float(np.sqrt(squared or 1.0))
    return search_blocks(items, queries, k, lambda q, i: count_collisions(q, i, k, length, seed), "double")
