"""Mine phrases whose words stand together more often than apart, from a weighted de Bruijn graph of words.

Texts are cut at punctuation into pieces.  In the graph of one language a node
is a pair of neighbouring words, and an edge joins two pairs that overlap in one
word, so an edge is a run of three words.  Only the edges are counted in the
texts.  All shorter counts follow from them:

- a pair occurs as often as edges leave its node, plus the pieces that end with it;
- a word occurs as often as its pairs, plus the pieces that end with it.

Nodes that are always entered and left the same way are compacted into paths.
The path of a phrase is the longer passage that it is always part of.

Words are 64-bit hashes while they are counted.  The dictionary that turns them
back into text also shows whether two words share a hash; if so, everything is
hashed anew with another seed, so the counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import small_batches, staged
from starloom.llm.words import mixed, text_chunks, word_hashes

#: Bytes that end a piece, and bytes that end a word.
_PIECE_END = np.zeros(256, dtype=bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD_END = _PIECE_END.copy()
_WORD_END[[0x20, 0x09]] = True

#: Words that a task counts or lists together before it hands them on.
COUNTED_TOGETHER = 2_000_000


def _words(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, bytes, row of each word, its start, its hash) for runs of rows of a batch with `key` and `text`."""
    keys = batch.column("key").to_numpy().view(np.uint64)
    for first, data, offsets in text_chunks(batch.column("text")):
        hashes, starts, ends = word_hashes(data, offsets, _WORD_END)
        rows = np.repeat(np.arange(first, first + len(offsets) - 1), np.diff(ends))
        yield first, data, rows, starts, mixed(hashes + keys[rows])


def _distinct(hashes: list[np.ndarray], columns: list[list[pa.Array]]) -> tuple[np.ndarray, list[pa.Array]]:
    found, at = np.unique(np.concatenate(hashes), return_index=True)
    return found, [pa.concat_arrays(column).take(pa.array(at)) for column in columns]


def _list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(hash, lang, word) of the distinct words, possibly more than once."""
    held: tuple[list, list[list]] = ([], [[], []])
    for batch in batches:
        for _, data, rows, starts, hashes in _words(batch):
            if not len(hashes):
                continue
            found, at = np.unique(hashes, return_index=True)
            at.sort()
            edges = np.append(np.flatnonzero(_WORD_END[data]), len(data))
            stops = np.minimum(edges[np.searchsorted(edges, starts[at])], np.append(starts, len(data))[at + 1])
            offsets = np.append(np.column_stack([starts[at], stops]).ravel(), len(data))
            lowered = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
            tokens = pa.Array.from_buffers(pa.large_string(), 2 * len(at), [None, pa.py_buffer(offsets), pa.py_buffer(lowered)])
            held[0].append(hashes[at])
            held[1][0].append(batch.column("lang").take(pa.array(rows[at])))
            held[1][1].append(tokens.take(pa.array(np.arange(0, 2 * len(at), 2))))
            if sum(map(len, held[0])) >= COUNTED_TOGETHER // 4:
                found, columns = _distinct(*held)
                held = ([found], [[c] for c in columns])
                if len(found) >= COUNTED_TOGETHER // 8:
                    yield _word_rows(*held)
                    held = ([], [[], []])
    if held[0]:
        yield _word_rows(*held)


def _word_rows(hashes: list[np.ndarray], columns: list[list[pa.Array]]) -> pa.RecordBatch:
    found, (langs, words) = _distinct(hashes, columns)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), langs, words.cast(pa.string())], names=["hash", "lang", "word"])


def _count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, c, n): runs of three words and how often they occur; 0 stands for words missing at the end of a piece."""
    held, size = [], 0
    for batch in batches:
        for _, data, rows, starts, hashes in _words(batch):
            piece = np.cumsum(_PIECE_END[data])[starts]
            run = np.zeros((3, len(hashes)), np.uint64)
            run[0] = hashes
            for k in (1, 2):
                same = (piece[k:] == piece[:-k]) & (rows[k:] == rows[:-k])
                run[k, :-k][same] = hashes[k:][same]
            held.append(run)
            size += len(hashes)
            if size >= COUNTED_TOGETHER:
                yield from _edge_rows(held)
                held, size = [], 0
    if size:
        yield from _edge_rows(held)


def _edge_rows(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    runs = np.concatenate(held, axis=1)
    runs = runs[:, np.argsort(mixed(runs[0] + mixed(runs[1] + mixed(runs[2]))))]
    first = np.flatnonzero(np.append(True, (runs[:, 1:] != runs[:, :-1]).any(axis=0)))
    counts = np.diff(np.append(first, runs.shape[1]))
    runs = runs[:, first].view(np.int64)
    for at in range(0, len(first), 100_000):
        part = slice(at, at + 100_000)
        yield pa.RecordBatch.from_arrays([*(pa.array(x[part]) for x in runs), pa.array(counts[part])], names=["a", "b", "c", "n"])


class _Sums:
    """Sums of sorted rows that share their first `width` keys, over batches; the last group waits for more rows."""

    def __init__(self, width: int):
        self.width, self.rows = width, np.empty((4, 0), np.int64)

    def add(self, rows: np.ndarray) -> np.ndarray:
        rows = np.concatenate([self.rows, rows], axis=1)
        keys = rows[: self.width]
        first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        sums = rows[:, first]
        sums[self.width : 3] = 0
        sums[3] = np.add.reduceat(rows[3], first)
        self.rows = sums[:, -1:]
        return sums[:, :-1]


def _flows(least: int):
    """From sorted edges: runs and pairs that occur at least `least` times, and what this task has of each word."""

    def kept(sums: np.ndarray, width: int) -> np.ndarray:
        return sums if width == 1 else sums[:, (sums[width - 1] != 0) & (sums[3] >= least)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = [_Sums(width) for width in (3, 2, 1)]
        for batch in batches:
            if batch.num_rows:
                rows = np.stack([column.to_numpy() for column in batch.columns])
                yield rows_of([kept(level.add(rows), level.width) for level in levels])
        yield rows_of([kept(level.rows, level.width) for level in levels])

    def rows_of(parts: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(parts, axis=1)], names=["a", "b", "c", "n"])

    return run


def _passages(grams: DataFrame) -> DataFrame:
    """(a, b, before, after): how many words always stand before and after a pair, for pairs that have any.

    A pair is always followed by a word when one edge carries all of its
    occurrences, and likewise always preceded.  Each step doubles the length of
    the known paths.  They end, since every piece does.
    """
    onward = grams.where("n = ab").selectExpr("'after' as way", "a", "b", "b as to_a", "c as to_b", "1L as steps")
    back = grams.where("n = bc").selectExpr("'before' as way", "b as a", "c as b", "a as to_a", "b as to_b", "1L as steps")
    paths, known = staged(onward.unionByName(back)), None
    while (total := paths.agg(F.sum("steps")).first()[0]) != known:
        known = total
        beyond = paths.selectExpr("way", "a as to_a", "b as to_b", "to_a as far_a", "to_b as far_b", "steps as more")
        paths = staged(
            paths.join(beyond, ["way", "to_a", "to_b"], "left").selectExpr(
                "way", "a", "b", "coalesce(far_a, to_a) as to_a", "coalesce(far_b, to_b) as to_b", "steps + coalesce(more, 0) as steps"
            )
        )
    return paths.groupBy("a", "b").agg(*(F.sum(F.when(F.col("way") == way, F.col("steps"))).alias(way) for way in ("before", "after")))


def _cut(at: int, left: str, right: str) -> Column:
    """(score, at, l, r) of cutting a phrase after `at` words; exact, as the products may pass 64 bits."""
    score = F.expr(
        f"(cast(n as decimal(19,0)) * cast(n as decimal(19,0)) * 1000000) div (cast({left} as decimal(19,0)) * cast({right} as decimal(19,0)))"
    )
    return F.struct(score.alias("score"), F.lit(at).alias("at"), F.col(left).alias("l"), F.col(right).alias("r"))


def _hashed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, text) of the documents, and the dictionary (hash, lang, word) of their words."""
    lang = F.coalesce("lang", F.lit("und"))
    for seed in count():
        texts = docs.select(lang.alias("lang"), F.xxhash64(lang, F.lit(seed)).alias("key"), "text")
        entry = F.struct("lang", "word")
        words = staged(
            texts.mapInArrow(_list_words, "hash long, lang string, word string")
            .groupBy("hash").agg(F.min(entry).alias("first"), F.max(entry).alias("last"))
        )
        if words.where("first != last or hash = 0").isEmpty():
            return texts.select("key", "text"), words.select("hash", "first.*")


def top_phrases(docs: DataFrame, least: int = 10, percent: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of two and three words of each language, by how much they hold together.

    Needs columns lang and text; null languages count as `und`, null texts are
    empty, repeated rows count again, and other columns are ignored.  A phrase
    occurs at least `least` times (a).  It is cut in two where its score
    1000000 a a / (l r), rounded down, is lowest; l and r are the counts of both parts.  A
    phrase inside a longer one that has at least `percent` percent of its
    occurrences is left out.  n is the number of words of the language;
    passage_words is the length of the longer passage that always surrounds the phrase, itself included.
    """
    small_batches(docs.sparkSession)
    texts, dictionary = _hashed(docs)
    edges = texts.mapInArrow(_count_edges, "a long, b long, c long, n long")
    counts = staged(
        edges.repartition("a", "b").sortWithinPartitions("a", "b", "c").mapInArrow(_flows(least), "a long, b long, c long, n long")
    )
    words = staged(
        counts.where("b = 0").groupBy(F.col("a").alias("hash")).agg(F.sum("n").alias("count")).join(dictionary, "hash")
    )
    pairs = counts.where("b != 0 and c = 0").select("a", "b", "n")
    grams = staged(
        counts.where("c != 0")
        .join(pairs.withColumnRenamed("n", "ab"), ["a", "b"])
        .join(pairs.selectExpr("a as b", "b as c", "n as bc"), ["b", "c"])
    )
    passages = staged(_passages(grams))
    longer = grams.selectExpr("explode(array(struct(a, b, n), struct(b as a, c as b, n))) as p").groupBy("p.a", "p.b").agg(F.max("p.n").alias("longer"))

    common = words.where(F.col("count") >= least)
    first, second, third = (common.selectExpr(f"hash as {x}", f"word as {x}_word", f"count as {x}_count") for x in "abc")
    lang = common.selectExpr("hash as a", "lang")
    of_two = (
        pairs.join(longer, ["a", "b"], "left").where(f"longer is null or 100 * longer < {percent} * n")
        .join(passages, ["a", "b"], "left")
        .join(first, "a").join(second, "b").join(lang, "a")
        .select(
            "lang", "n", F.concat_ws(" ", "a_word", "b_word").alias("phrase"), _cut(1, "a_count", "b_count").alias("cut"),
            F.expr("2 + coalesce(before, 0) + coalesce(after, 0)").alias("passage_words"),
        )
    )
    of_three = (
        grams.join(passages.select("a", "b", "before"), ["a", "b"], "left")
        .join(passages.selectExpr("a as b", "b as c", "after"), ["b", "c"], "left")
        .join(first, "a").join(second, "b").join(third, "c").join(lang, "a")
        .select(
            "lang", "n", F.concat_ws(" ", "a_word", "b_word", "c_word").alias("phrase"),
            F.least(_cut(1, "a_count", "bc"), _cut(2, "ab", "c_count")).alias("cut"),
            F.expr("3 + coalesce(before, 0) + coalesce(after, 0)").alias("passage_words"),
        )
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    return (
        of_two.unionByName(of_three)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .join(words.groupBy("lang").agg(F.sum("count").alias("total")), "lang")
        .selectExpr("lang", "rank", "phrase", "n as a", "cut.l", "cut.r", "total as n", "cut.score", "passage_words")
    )
