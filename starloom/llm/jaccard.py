"""Join near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact.  Shingles get one global order, rarest first, and two
similar sets must share a shingle among the first (1 - threshold) of each.  The
steps:

1. Equal shingle sets collapse into one class; only classes are compared.
2. A fixed-size table of counters, summed over all documents, gives the order.
   Any order gives the same result; a rare-first one keeps shared passages out
   of the prefixes.
3. Classes meet in the buckets of their prefix shingles.  In each bucket the
   class whose prefix shingle comes first in its own order, so the one with the
   fewest rare words, is the hub; every member is verified against it.
4. Members already connected need no further comparison.  The others are joined
   within their buckets under the length, positional and suffix filters, and
   each surviving pair is verified once.

A large group of edited copies is thus compared with its hub, not pair by pair.
The suffix filter is a lower bound of the symmetric difference: the parities of
a set's members over hash ranges.  Their number grows with the set, so that the
filter tells long texts apart as well as short ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from starloom.llm.common import small_batches, staged
from starloom.llm.components import components
from starloom.llm.words import shingle_sets

#: Counters of the frequency table that orders shingles (1 byte each, sent to every executor).
COUNTERS = 1 << 23
#: Counters that are summed together.
COUNTER_BLOCK = 1 << 14
#: Marks of the table by which texts are picked before they are joined (1 byte each, sent to every executor).
MARKS = 1 << 22
#: Least number of hash ranges of the suffix filter, and the number to which they are folded inside the buckets.
FOLDED_BITS = 512
#: Hash ranges of the second filter inside the buckets, for sets of more than FOLDED_BITS members.
WIDE_BITS = 2048


def _set_key(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _parities(shingles: np.ndarray, ranges: int | None = None) -> np.ndarray:
    """Whether each hash range holds an odd number of shingles, as 64-bit integers.

    Unless given, the number of ranges is a power of two, and at least twice that of the shingles.
    """
    ranges = ranges or max(FOLDED_BITS, 1 << (2 * len(shingles) - 1).bit_length()) if len(shingles) else FOLDED_BITS
    odd = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % ranges, minlength=ranges) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def summed_counters(rows: DataFrame, size: int, slots: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """A table of `size` counters, up to 255 each, that counts the slots given for all rows.

    Each core fills one table, however many splits the input has.  The tables
    are summed block by block, so no task holds more than one table.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, np.uint8)
        for batch in batches:
            for found in slots(batch):
                places, times = np.unique(found, return_counts=True)
                table[places] = np.minimum(table[places] + times, 255)
        blocks = table.reshape(-1, COUNTER_BLOCK)
        yield pa.RecordBatch.from_pydict({"block": np.arange(len(blocks), dtype=np.int32), "held": [x.tobytes() for x in blocks]})

    def add_up(tables: pa.Table) -> pa.Table:
        total = np.zeros(COUNTER_BLOCK, np.int64)
        for held in tables["held"]:
            total += np.frombuffer(held.as_buffer(), np.uint8)
        return pa.table({"block": tables["block"][:1], "held": [np.minimum(total, 255).astype(np.uint8).tobytes()]})

    schema = "block int, held binary"
    cores = rows.sparkSession.sparkContext.defaultParallelism
    summed = rows.coalesce(cores).mapInArrow(fill, schema).groupBy("block").applyInArrow(add_up, schema)
    table = np.zeros((size // COUNTER_BLOCK, COUNTER_BLOCK), np.uint8)
    for row in summed.toLocalIterator():
        table[row["block"]] = np.frombuffer(row["held"], np.uint8)
    return table.ravel()


def shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """Documents per shingle, by hash into COUNTERS counters."""

    def slots(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        held, size = [], 0
        for _, shingles in shingle_sets(batch.column(0), width):
            held.append((shingles & np.uint64(COUNTERS - 1)).astype(np.int64))
            size += len(shingles)
            if size >= 500_000:
                yield np.concatenate(held)
                held, size = [], 0
        if held:
            yield np.concatenate(held)

    return summed_counters(texts, COUNTERS, slots)


def _classes(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, parities, wide) of every document; documents with equal sets share the key.

    `wide` holds the parities over WIDE_BITS ranges, or null for short texts.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (len(s), _set_key(s) if len(s) else None, _parities(s), _parities(s, WIDE_BITS) if len(s) > FOLDED_BITS else None)
                for _, s in shingle_sets(batch.column(1), width)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([n for n, _, _, _ in found], pa.int64()),
                    pa.array([k for _, k, _, _ in found], pa.int64()),
                    pa.array([p for _, _, p, _ in found], pa.list_(pa.int64())),
                    pa.array([w for _, _, _, w in found], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_key", "parities", "wide"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(keys, f"doc_id {kind}, n_shingles long, set_key long, parities array<long>, wide array<long>")


def _prefixes(docs: DataFrame, width: int, percent: int, counts) -> DataFrame:
    """(token, set_key, n, pos): the rarest shingles of each set, as many as two similar sets must share one of."""

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = counts.value, set()
        for batch in batches:
            held, rows = [], 0
            for _, shingles in shingle_sets(batch.column(0), width):
                n = len(shingles)
                key = _set_key(shingles) if n else None
                if not n or key in seen:
                    continue
                seen.add(key)
                order = np.lexsort((shingles, table[shingles & np.uint64(COUNTERS - 1)]))
                size = n - (percent * n + 99) // 100 + 1
                held.append((shingles[order[:size]].view(np.int64), key, n))
                rows += size
                if rows >= 200_000:
                    yield _prefix_rows(held)
                    held, rows = [], 0
            if held:
                yield _prefix_rows(held)

    return docs.select("text").mapInArrow(prefix, "token long, set_key long, n int, pos int")


def _prefix_rows(held: list[tuple[np.ndarray, int, int]]) -> pa.RecordBatch:
    sizes = [len(tokens) for tokens, _, _ in held]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([tokens for tokens, _, _ in held])),
            pa.array(np.repeat(np.array([k for _, k, _ in held], np.int64), sizes)),
            pa.array(np.repeat(np.array([n for _, _, n in held], np.int32), sizes)),
            pa.array(np.concatenate([np.arange(s, dtype=np.int32) for s in sizes])),
        ],
        names=["token", "set_key", "n", "pos"],
    )


def _picked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, text) of the wanted documents and of few others, found without moving any text.

    A table of fixed size marks the hashes of the wanted ids.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).alias("place")
    marks = summed_counters(wanted.select(place), MARKS, lambda batch: iter([batch.column(0).to_numpy()])) > 0
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = shared.value[batch.column(2).to_numpy()]
            if kept.any():
                yield batch.select([0, 1]).filter(pa.array(kept))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", place).mapInArrow(pick, f"doc_id {kind}, text string")


def _similar(pairs: DataFrame, docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """(a, b) document ids of the pairs (a_key, b_key) of classes whose sets are similar enough.

    Only the sets of classes in a pair are made, each from the text of one of its documents.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(2).to_pylist()
            for row, shingles in shingle_sets(batch.column(1), width):
                if len(shingles) and _set_key(shingles) == keys[row]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([keys[row]], pa.int64()), batch.column(0).slice(row, 1), pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))],
                        names=["set_key", "doc_id", "shingles"],
                    )

    keys = pairs.select(F.explode(F.array("a_key", "b_key")).alias("set_key")).distinct()
    wanted = staged(classes.join(keys, "set_key").select("doc_id", "set_key").orderBy("doc_id"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    made = staged(
        _picked(docs, wanted).join(wanted, "doc_id").select("doc_id", "text", "set_key").mapInArrow(sets, f"set_key long, doc_id {kind}, shingles array<long>")
    )
    left = made.select(F.col("set_key").alias("a_key"), F.col("doc_id").alias("a"), F.col("shingles").alias("a_set"))
    right = made.select(F.col("set_key").alias("b_key"), F.col("doc_id").alias("b"), F.col("shingles").alias("b_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (
        pairs.join(left, "a_key")
        .join(right, "b_key")
        .where(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both))
        .select("a", "b")
    )


def _length_filter(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _suffix_filter(differing: Column, n: Column, percent: int) -> Column:
    """Whether two sets of `n` members together may be similar, by the least number of members that differ."""
    return (100 + percent) * differing <= (100 - percent) * n


def _folded_word(parities: Column, word: Column, words: Column) -> Column:
    """One 64-bit integer of the parities over `words` * 64 wider hash ranges."""
    return F.aggregate(F.sequence(word, F.size(parities) - 1, words), F.lit(0).cast("long"), lambda x, k: x.bitwiseXOR(parities[k]))


def _folded(parities: Column) -> Column:
    """The parities over the FOLDED_BITS widest hash ranges."""
    words = F.lit(FOLDED_BITS // 64)
    return F.transform(F.sequence(F.lit(0), words - 1), lambda i: _folded_word(parities, i, words))


def _differing(a: Column, b: Column) -> Column:
    """Hash ranges whose parities differ, over the ranges of the smaller set."""
    words = F.least(F.size(a), F.size(b))
    return F.aggregate(
        F.sequence(F.lit(0), words - 1),
        F.lit(0),
        lambda n, i: n + F.bit_count(_folded_word(a, i, words).bitwiseXOR(_folded_word(b, i, words))),
    )


def _differing_folded(a: Column, b: Column) -> Column:
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(FOLDED_BITS // 64)), F.lit(0))


def _differing_wide(a: Column, b: Column) -> Column:
    """The same over WIDE_BITS ranges; 0 where one of the sets is short and has none."""
    words = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.coalesce(F.aggregate(words, F.lit(0), lambda n, x: n + x), F.lit(0))


def _plausible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a_key, b_key) of classes that pass the suffix filter, before any whole set is made."""
    sides = [classes.select(F.col("set_key").alias(f"{x}_key"), F.col("size").alias(f"{x}_size"), F.col("parities").alias(x)) for x in "ab"]
    return (
        pairs.join(sides[0], "a_key").join(sides[1], "b_key")
        .where(_suffix_filter(_differing(F.col("a"), F.col("b")), F.col("a_size") + F.col("b_size"), percent))
        .select("a_key", "b_key")
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents connected by similar shingle sets.

    Two documents are linked when their sets' Jaccard similarity is at least
    `percent` / 100.  component_id is the smallest doc_id reachable by links.
    A text of fewer than `width` words is one shingle; null texts and texts
    without words have none and link with nothing.  One row comes back per input
    row; rows sharing a doc_id count as one document when links are followed,
    and rows without a doc_id are linked with nothing.  Other columns are
    ignored.
    """
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    members = staged(_classes(docs, width))
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs.select("text"), width))
    bucket = Window.partitionBy("token")
    buckets = staged(
        _prefixes(docs, width, percent, counts)
        .repartition("token")
        .dropDuplicates(["token", "set_key"])
        .withColumn("hub", F.min(F.struct("pos", "set_key", "n")).over(bucket))
        .withColumn("last", F.max("set_key").over(bucket))
        .withColumn("first", F.min("set_key").over(bucket))
        .where("first < last")
        .drop("first", "last")
    )
    classes = staged(
        members.where("set_key is not null and doc_id is not null")
        .groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("parities").alias("parities"), F.first("wide").alias("wide"))
    )
    hub = F.col("hub.set_key")
    met = (
        buckets.where((hub != F.col("set_key")) & _length_filter(F.col("n"), F.col("hub.n"), percent))
        .select(F.least("set_key", hub).alias("a_key"), F.greatest("set_key", hub).alias("b_key"))
        .distinct()
    )
    stars = staged(_plausible(met, classes, percent))
    near = staged(_similar(stars, docs, classes, width, percent))
    groups = components(near)

    placed = staged(
        buckets.select("token", "set_key", "n", "pos")
        .join(classes.select("set_key", "doc_id", _folded(F.col("parities")).alias("parities"), "wide"), "set_key")
        .join(groups.select(F.col("node").alias("doc_id"), "root"), "doc_id", "left")
        .withColumn("root", F.coalesce("root", "doc_id"))
        .drop("doc_id")
    )
    a, b = placed.alias("a"), placed.alias("b")
    n = F.col("a.n") + F.col("b.n")
    shared = F.least("a.pos", "b.pos") + F.least(F.col("a.n") - F.col("a.pos"), F.col("b.n") - F.col("b.pos"))
    met = (
        a.join(
            b,
            (F.col("a.token") == F.col("b.token"))
            & (F.col("a.set_key") < F.col("b.set_key"))
            & (F.col("a.root") != F.col("b.root"))
            & _length_filter(F.col("a.n"), F.col("b.n"), percent)
            & ((100 + percent) * shared >= percent * n)
            & _suffix_filter(_differing_folded(F.col("a.parities"), F.col("b.parities")), n, percent)
            & _suffix_filter(_differing_wide(F.col("a.wide"), F.col("b.wide")), n, percent),
        )
        .select(F.col("a.set_key").alias("a_key"), F.col("b.set_key").alias("b_key"))
        .distinct()
        .join(stars, ["a_key", "b_key"], "left_anti")
    )
    others = staged(_plausible(met, classes, percent))
    groups = components(near.unionByName(_similar(others, docs, classes, width, percent)))

    roots = classes.join(groups.select(F.col("node").alias("doc_id"), "root"), "doc_id", "left").select(
        "set_key", F.coalesce("root", "doc_id").alias("root")
    )
    return members.join(roots, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id")
    )
