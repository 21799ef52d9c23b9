"""Exact top-k inner products by reading sorted lists without random access.

Each component of the items is a list sorted by value.  For a query, the lists
are read from the end that adds most to the score.  What has been read bounds an
item's score from below and above; the last values read bound the items not
seen at all.  Reading stops when no outsider can reach the k-th best lower
bound; the scores of the items still in question are then resolved exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.vectors import Scored, search_blocks, top

#: Shares of each list after which the bounds are looked at.
DEPTHS = (1 / 16, 1 / 8, 1 / 4, 1 / 2, 1)


def read_lists(queries: Scored, items: Scored, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query of a block: ids and scores of its `k` best items in a block, its own id left out.

    All queries read the lists to the same depth, so what is known of an item
    depends on a query only through the signs of its components: positive ones
    read a list from the top, negative ones from the bottom.
    """
    ids, x = items
    query_ids, q = queries
    n = len(ids)
    order = np.argsort(x, axis=0, kind="stable")
    values = np.take_along_axis(x, order, axis=0)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
    open_queries = np.arange(len(query_ids))
    for depth in DEPTHS:
        read = max(1, int(n * depth))
        from_top, from_bottom = place >= n - read, place < read
        up, down = np.maximum(q[open_queries], 0), np.minimum(q[open_queries], 0)
        own = query_ids[open_queries][:, None] == ids
        lower = up @ np.where(from_top, x, values[0]).T + down @ np.where(from_bottom, x, values[-1]).T
        lower[own] = -np.inf
        bar = np.partition(lower, -k, axis=1)[:, -k] if n > k else np.full(len(own), -np.inf)
        outsider = up @ values[n - read] + down @ values[read - 1]
        ended = (outsider < bar) | (read == n)
        if not ended.any():
            continue
        upper = up[ended] @ np.where(from_top, x, values[n - read]).T + down[ended] @ np.where(from_bottom, x, values[read - 1]).T
        for row, possible in zip(np.flatnonzero(ended), (upper >= bar[ended, None]) & ~own[ended], strict=True):
            left = np.flatnonzero(possible)
            yield int(query_ids[open_queries[row]]), *top(ids[left], x[left] @ q[open_queries[row]], k)
        open_queries = open_queries[~ended]


def top_inner_products(items: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's `k` highest integer inner products, ties to the smaller id.

    Both tables have (id, vec) with whole numbers as doubles, products and sums
    below 2^53.  An item with the query's own id is left out.  With fewer than
    `k` items all are returned; an item repeated in the table counts each time.
    """
    return search_blocks(items, queries, k, lambda q, i: read_lists(q, i, k), "long")


def scaled(vectors: DataFrame, factor: int = 256) -> DataFrame:
    """(id, vec) with every component turned into floor(factor * x)."""
    return vectors.withColumn("vec", F.transform("vec", lambda v: F.floor(v * factor).cast("double")))
