"""Assign rows to shards by jump consistent hashing.

A row's key and the number of shards decide its shard, with no table of ring
positions.  When one shard is appended, the rows that move all go to the new
shard, and they are the share that it is due.

Slots number the rows of a shard without gaps.  Each input partition counts its
own rows per shard; the counts of the partitions before it give its offset, so
no shard's rows ever meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from starloom.llm.common import staged

_FACTOR = np.uint64(2862933555777941757)  # multiplier of the jump hash's random sequence


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key, from 0 to shards - 1."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    target = shard.copy()
    while len(moving):
        shard[moving] = target[moving]
        state[moving] = state[moving] * _FACTOR + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        target[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[target[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any simple type.  Null keys all share one shard."""

    @F.pandas_udf("int")
    def shard(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return shard(F.xxhash64(key.cast("string")))


def with_slots(rows: DataFrame) -> DataFrame:
    """Add `slot`, gapless from 0 in each `shard`, to rows that have an int column `shard`.

    Every row gets its own slot, repeated rows included.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        counts: dict[int, int] = {}
        for batch in batches:
            shards = pd.Series(batch.column("shard").to_numpy(zero_copy_only=False))
            within = shards.groupby(shards).cumcount() + shards.map(counts).fillna(0).astype("int64")
            for shard, n in shards.value_counts().items():
                counts[shard] = counts.get(shard, 0) + int(n)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(shards), part, np.int32)), pa.array(within.to_numpy(np.int64))],
                names=[*batch.schema.names, "_part", "_within"],
            )

    schema = StructType([*rows.schema.fields, StructField("_part", IntegerType()), StructField("_within", LongType())])
    numbered = staged(rows.mapInArrow(number, schema))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("shard", "_part")
        .agg(F.count("*").alias("_rows"))
        .select("shard", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    )
    return (
        numbered.join(staged(offsets), ["shard", "_part"])
        .withColumn("slot", F.col("_offset") + F.col("_within"))
        .drop("_part", "_within", "_offset")
    )


def shard_report(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Per document: its size in bytes plus one, text checksum, shard, slot, and shard if one more were added.

    The law is `key`: the document's id and the shard count decide.  A null text
    has size 1 and checksum 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write whole rows as Parquet, one folder `_shard=n` per shard; shards stay spread over files."""
    docs.withColumn("_shard", shard_of(F.col(key), shards)).write.partitionBy("_shard").parquet(path)
