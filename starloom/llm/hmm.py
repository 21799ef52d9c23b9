"""Score texts with a hidden Markov language model trained by Baum-Welch.

A latent state follows the text from word to word.  It chooses a word's class
and the class chooses the word, so that the model stays small however many
distinct words the collection has:

    P(word | state) = P(class | state) * P(word) / P(class)

P(word) are smoothed counts of all training words.  Frequent words have a class
of their own; the others share one by their ending, which also places words
never seen.  A text's log probability is the sum over its words of log P(word)
plus what the states add to it.

Baum-Welch counts come from every training text, summed over the partitions as
a tree.  Texts are cut into segments for them.  Scoring is exact for the whole
text: each segment becomes a matrix of state to state, and the scaled forward
recursion runs over the segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import staged
from starloom.llm.words import mixed, text_chunks, word_hashes

STATES = 8
#: Words with a class of their own, and classes shared by words with equal endings.
OWN_CLASSES, ENDING_CLASSES = 4096, 4096
END = OWN_CLASSES + ENDING_CLASSES
#: Passes of Baum-Welch over all training texts.
PASSES = 3
#: Texts, and characters of each, from which the starting values are drawn.
START_TEXTS, START_CHARS = 1000, 4000
SEGMENT = 64
#: Word counts sent to every executor (16 bytes each); rarer words are looked up by a join.
SHARED_WORDS = 300_000


def _endings(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ending class of each word: a hash of its last three bytes, white space and punctuation aside."""
    ends = np.append(starts[1:], len(data))
    code = np.zeros(len(starts), np.uint64)
    last = ends - 1
    for _ in range(3):
        for _ in range(3):  # step over white space and ASCII marks
            byte = data[np.maximum(last, 0)]
            skip = (last > starts) & ((byte < 48) | ((byte > 57) & (byte < 65)))
            last = last - skip
        inside = last >= starts
        byte = data[np.maximum(last, 0)] | 32
        code = code * np.uint64(257) + np.where(inside, byte, 0).astype(np.uint64)
        last = last - 1
    return (mixed(code) % np.uint64(ENDING_CLASSES)).astype(np.int64)


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, word hashes, ending classes, offsets of the rows in them) of runs of texts."""
    for row, data, offsets in text_chunks(column):
        words, starts, rows = word_hashes(data, offsets)
        yield row, words, _endings(data, starts), rows


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n): how often each word, as a hash, occurs in all texts."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, endings, n = (np.concatenate(x) for x in zip(*parts, strict=True))
        distinct, first, where = np.unique(words, return_index=True, return_inverse=True)
        return distinct, endings[first], np.bincount(where, weights=n, minlength=len(distinct))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, words, endings, _ in _tokens(batch.column(0)):
                if len(words):
                    held.append(merged([(words, endings, np.ones(len(words)))]))
                    size += len(held[-1][0])
                if size > 3_000_000:
                    yield rows(merged(held))
                    held, size = [], 0
        if held:
            yield rows(merged(held))

    def rows(found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(found[0].view(np.int64)), pa.array(found[1].astype(np.int32)), pa.array(found[2].astype(np.int64))],
            names=["word", "ending", "n"],
        )

    return (
        texts.mapInArrow(count, "word long, ending int, n long")
        .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))
    )


class Vocabulary:
    """Training counts: totals, the shared words sorted by hash, and the probability of every class."""

    def __init__(self, counts: DataFrame, texts: int):
        sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
        self.distinct = int(sizes["words"].sum()) + (texts > 0)
        self.tokens = int((sizes["n"] * sizes["words"]).sum()) + texts
        self.space = self.tokens + 0.5 * (self.distinct + 1)
        fits = sizes[sizes["words"].cumsum() <= SHARED_WORDS]
        least = int(fits["n"].min()) if len(fits) else 1 << 62
        shared = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
        rank = np.arange(len(shared))
        shared["class"] = np.where(rank < OWN_CLASSES, rank, OWN_CLASSES + shared["ending"].to_numpy(np.int64))
        self.end_log = float(np.log10((texts + 0.5) / self.space))
        mass = np.zeros(END + 1)
        own = shared.iloc[:OWN_CLASSES]
        mass[: len(own)] = own["n"] + 0.5
        mass[END] = texts + 0.5
        endings = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
        np.add.at(mass, OWN_CLASSES + endings["ending"], endings["n"] + 0.5 * endings["words"])
        np.add.at(mass, OWN_CLASSES + own["ending"], -(own["n"] + 0.5))
        # every ending may also bring a word never seen
        mass[OWN_CLASSES:END] = np.maximum(mass[OWN_CLASSES:END], 0) + 0.5
        mass[len(own) : OWN_CLASSES] = 0.5
        self.class_share = mass / self.space
        by_hash = shared.assign(word=shared["word"].to_numpy(np.int64).view(np.uint64)).sort_values("word")
        self.words = by_hash["word"].to_numpy()
        self.logs = np.log10((by_hash["n"].to_numpy() + 0.5) / self.space)
        self.classes = by_hash["class"].to_numpy(np.int64)

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(is shared, place among the shared words, class) of each word."""
        if not len(self.words):
            return np.zeros(len(words), bool), np.zeros(len(words), np.int64), OWN_CLASSES + endings
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[place] == words
        return known, place, np.where(known, self.classes[place], OWN_CLASSES + endings)


def _sequences(words_classes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class sequences of all texts, each with its end, and their offsets."""
    offsets = rows + np.arange(len(rows))
    sequence = np.full(offsets[-1], END, np.int64)
    keep = np.ones(len(sequence), bool)
    keep[offsets[1:] - 1] = False
    sequence[keep] = words_classes
    return sequence, offsets


def _segments(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, text) of the segments of all texts, in order."""
    lengths = np.diff(offsets)
    per_text = -(-lengths // SEGMENT)
    text = np.repeat(np.arange(len(lengths)), per_text)
    within = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = offsets[:-1][text] + SEGMENT * within
    return start, np.minimum(SEGMENT, offsets[1:][text] - start), text


def text_gains(sequence: np.ndarray, offsets: np.ndarray, start: np.ndarray, move: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """log10 of the sum over all state paths of each text.

    `start` is the distribution of the state before the first word, `move` the
    transitions, `gain` [class, state] is P(class | state) / P(class).
    """
    first, length, text = _segments(offsets)
    order = np.argsort(-length, kind="stable")
    matrices = np.tile(np.eye(len(start)), (len(first), 1, 1))
    logs = np.zeros(len(first))
    for t in range(int(length.max(initial=0))):
        own = order[: np.searchsorted(-length[order], -t)]
        now = (matrices[own].reshape(-1, len(start)) @ move).reshape(len(own), len(start), -1) * gain[sequence[first[own] + t]][:, None, :]
        scale = now.max(axis=(1, 2), keepdims=True)
        matrices[own] = now / scale
        logs[own] += np.log10(scale[:, 0, 0])
    texts = len(offsets) - 1
    state, total = np.tile(start, (texts, 1)), np.bincount(text, weights=logs, minlength=texts)
    begin = np.searchsorted(text, np.arange(texts))
    count = np.diff(np.append(begin, len(text)))
    for k in range(int(count.max(initial=0))):
        own = np.flatnonzero(count > k)
        now = np.einsum("ds,dst->dt", state[own], matrices[begin[own] + k])
        scale = now.sum(axis=1, keepdims=True)
        state[own], total[own] = now / scale, total[own] + np.log10(scale[:, 0])
    return total


def expected_counts(sequence: np.ndarray, offsets: np.ndarray, start: np.ndarray, move: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of the segments of all texts: starts, transitions and classes per state, in one row each."""
    first, length, _ = _segments(offsets)
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    steps, states = int(length.max(initial=0)), len(start)
    active = [int(np.searchsorted(-length, -t)) for t in range(steps)]
    forward = np.zeros((steps, len(first), states))
    before = np.tile(start, (len(first), 1))
    for t, n in enumerate(active):
        now = (before[:n] @ move) * gain[sequence[first[:n] + t]]
        forward[t, :n] = before[:n] = now / now.sum(axis=1, keepdims=True)
    counts = np.zeros((1 + states + END + 1, states))
    after = np.ones((len(first), states))
    for t in range(steps - 1, -1, -1):
        n = active[t]
        classes = sequence[first[:n] + t]
        both = forward[t, :n] * after[:n]
        both /= both.sum(axis=1, keepdims=True)
        for s in range(states):
            counts[1 + states :, s] += np.bincount(classes, weights=both[:, s], minlength=END + 1)
        come = gain[classes] * after[:n]
        last = forward[t - 1, :n] if t else np.tile(start, (n, 1))
        back = come @ move.T
        norm = (last * back).sum(axis=1, keepdims=True)
        counts[1 : 1 + states] += move * ((last / norm).T @ come)
        if not t:
            counts[0] += (last * back / norm).sum(axis=0)
        after[:n] = back / back.sum(axis=1, keepdims=True)
    return counts


def _parameters(counts: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, move, gain) from expected counts, smoothed towards the classes' overall shares."""
    states = counts.shape[1]
    start, move, classes = counts[0] + 1, counts[1 : 1 + states] + 1, counts[1 + states :].T
    background = share / share.sum()
    emit = (classes + 50 * background) / (classes.sum(axis=1, keepdims=True) + 50)
    return start / start.sum(), move / move.sum(axis=1, keepdims=True), (emit / share).T


def _starting_counts(classes: list[np.ndarray]) -> np.ndarray:
    """Counts from a mixture over a few texts, in which each text has one state: a start that tells states apart."""
    counts = np.zeros((1 + STATES + END + 1, STATES))
    bags = np.zeros((len(classes), END + 1), np.float32)
    for bag, own in zip(bags, classes, strict=True):
        bag += np.bincount(own, minlength=END + 1)
    share = np.random.default_rng(7).dirichlet(np.full(STATES, 0.1), len(bags))
    for _ in range(30):
        emit = share.T @ bags + 0.01
        logs = bags @ np.log(emit / emit.sum(axis=1, keepdims=True)).T + np.log(share.mean(axis=0) + 1e-9)
        share = np.exp((logs - logs.max(axis=1, keepdims=True)) / np.maximum(bags.sum(axis=1, keepdims=True) ** 0.5, 1))
        share /= share.sum(axis=1, keepdims=True)
    counts[1 + STATES :] = (share.T @ bags).T
    counts[0] = share.sum(axis=0)
    counts[1 : 1 + STATES] = np.eye(STATES) * 100
    return counts


def train(texts: DataFrame, keys: str = "doc_id"):
    """(word counts, Vocabulary, (start, move, gain)) learned from all rows of (`keys`, text)."""
    session = texts.sparkSession.sparkContext
    counts = staged(word_counts(texts.select("text")))
    vocabulary = Vocabulary(counts, texts.count())
    shared = session.broadcast(vocabulary)
    sample = (
        texts.select(F.xxhash64(keys, F.lit(3)).alias("place"), F.substring("text", 1, START_CHARS).alias("text"))
        .orderBy("place", "text").limit(START_TEXTS).select("text").toArrow()
    )
    drawn = []
    for _, words, endings, rows in _tokens(sample.column("text").combine_chunks()) if sample.num_rows else ():
        _, _, classes = vocabulary.look_up(words, endings)
        drawn += np.split(classes, rows[1:-1])
    model = _parameters(_starting_counts(drawn) if drawn else np.zeros((2 + STATES + END, STATES)), vocabulary.class_share)
    shape = (2 + STATES + END, STATES)

    for _ in range(PASSES):
        current = session.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], current=current) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for _, words, endings, rows in _tokens(batch.column(0)):
                    _, _, classes = shared.value.look_up(words, endings)
                    total += expected_counts(*_sequences(classes, rows), *current.value)
            yield pa.RecordBatch.from_pydict({"counts": [total.tobytes()]})

        sums = texts.select("text").mapInArrow(expect, "counts binary").rdd.map(lambda r: np.frombuffer(r[0]))
        if sums.getNumPartitions():
            model = _parameters(sums.treeReduce(np.add, depth=3).reshape(shape), vocabulary.class_share)
    return counts, vocabulary, model


def score(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model) -> DataFrame:
    """Per row of `docs`: doc_id, n_tokens, n_known, base_score and score.

    base_score is the log10 probability of the text's words by their smoothed
    counts alone, score that of the whole model.  Every text ends with an end
    token; null and empty texts are that token alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        for batch in batches:
            for row, words, endings, rows in _tokens(batch.column(1)):
                known, place, classes = vocabulary.look_up(words, endings)
                texts = len(rows) - 1
                text = np.repeat(np.arange(texts), np.diff(rows))
                logs = vocabulary.logs[place] if len(vocabulary.logs) else np.zeros(len(words))
                base = np.bincount(text[known], weights=logs[known], minlength=texts) + vocabulary.end_log
                rare = np.append(0, np.cumsum(~known))[rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, texts),
                        pa.array(np.diff(rows) + 1),
                        pa.array(np.bincount(text[known], minlength=texts) + int(vocabulary.tokens > 0)),
                        pa.array(base),
                        pa.array(text_gains(*_sequences(classes, rows), *model)),
                        pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pa.array(words[~known].view(np.int64))),
                    ],
                    names=["doc_id", "n_tokens", "n_known", "base", "gain", "rare"],
                )

    scored = staged(
        docs.select("doc_id", "text")
        .mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, base double, gain double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("known"),
            F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(vocabulary.space))).alias("more"),
        )
    )
    base = F.col("base") + F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        base.alias("base_score"), (base + F.col("gain")).alias("score"),
    )


def score_report(docs: DataFrame, folds: int = 5, held_out: int = 1) -> DataFrame:
    """Scores of all documents by a model of those outside the held-out fold (crc32 of the id modulo `folds`)."""
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out, F.lit(False))
    counts, vocabulary, model = train(docs.where(~out).select("doc_id", "text"))
    return score(docs, counts, vocabulary, model).select(
        "doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out, F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
