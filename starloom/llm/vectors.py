"""Blocks of vectors, so that queries meet items as matrices spread over many tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import staged

#: Vectors per block of items and of queries.
ITEM_BLOCK, QUERY_BLOCK = 4096, 512

Scored = tuple[np.ndarray, np.ndarray, np.ndarray]


def usable(vectors: DataFrame, vector: str, allow_zero: bool = True) -> DataFrame:
    """(id, vec as doubles) without null vectors and those with null or non-finite components."""
    x = F.transform(F.col(vector), lambda v: v.cast("double"))
    rows = vectors.select(F.col("vec_id").alias("id"), x.alias("vec")).where(
        F.col("id").isNotNull()
        & F.col("vec").isNotNull()
        & (F.size("vec") > 0)
        & F.forall("vec", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    )
    return rows if allow_zero else rows.where(F.exists("vec", lambda v: v != 0))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """(dim, block, ids, matrix): vectors of equal length packed in blocks of at most `size` rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}
        for batch in batches:
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                x = vector.values.to_numpy()
                own = held.setdefault(len(x), [])
                own.append((key, x))
                if len(own) == size:
                    yield block(held.pop(len(x)))
        yield from map(block, held.values())

    def block(rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "dim": [len(rows[0][1])],
            "ids": [np.array([k for k, _ in rows], np.int64).tobytes()],
            "matrix": [np.stack([x for _, x in rows]).tobytes()],
        })

    packed = staged(vectors.mapInArrow(pack, "dim long, ids binary, matrix binary"))
    return staged(packed.withColumn("block", F.monotonically_increasing_id()))


def search_blocks(
    items: DataFrame, queries: DataFrame, k: int,
    search: Callable[[Scored, Scored], Iterator[tuple[int, np.ndarray, np.ndarray]]], score_type: str,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` best items of each query, ties to the smaller id.

    `search` gets the (ids, matrix) of a block of queries and of a block of items
    and yields, per query, the ids and scores of its best items there.  Every block
    of queries meets every block of items, each pair in a row of its own.
    """
    own, others = _blocks(queries, QUERY_BLOCK), _blocks(items, ITEM_BLOCK)
    pairs = (
        own.select("dim", F.col("block").alias("q"))
        .join(others.select("dim", F.col("block").alias("i")), "dim")
        .select("q", "i")
    )
    rows = (
        staged(pairs)
        .join(own.select(F.col("block").alias("q"), "dim", F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix")), "q")
        .join(others.select(F.col("block").alias("i"), "ids", "matrix"), "i")
        .repartition("q", "i")
        .select("dim", "q_ids", "q_matrix", "ids", "matrix")
    )
    kind = np.int64 if score_type == "long" else np.float64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, q_ids, q_matrix, ids, matrix in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sides = [(np.frombuffer(a, np.int64), np.frombuffer(b).reshape(-1, dim)) for a, b in ((q_ids, q_matrix), (ids, matrix))]
                found = [*search(*sides)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(np.array([q for q, _, _ in found], np.int64), [len(x) for _, x, _ in found])),
                        pa.array(np.concatenate([x for _, x, _ in found]).astype(np.int64)),
                        pa.array(np.concatenate([s for _, _, s in found]).astype(kind)),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        rows.mapInArrow(run, f"query_id long, vec_id long, score {score_type}")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` highest scores with their ids, ties to the smaller id."""
    if len(ids) > k:  # sort only what can be among them
        best = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[best], scores[best]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
