"""Identify the language of texts with hyperdimensional letter n-gram profiles.

Every letter has a random vector of +1 and -1, made from its code point alone.
An n-gram is bound by multiplying its letters' vectors, each rotated by the
letter's place, and a text is the sum (bundle) of its n-grams.  A language's
prototype bundles all its labelled texts.  A text gets the language whose
prototype has the largest cosine with the text's vector.

Anything but letters counts as one space, so words have edges.  Texts count
equally in a prototype, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import small_batches
from starloom.llm.words import mixed

DIMENSIONS = 1024
#: Texts are handled in runs of about this many characters, which bounds a task's memory.
CHUNK_CHARS = 250_000
_CODE_BITS = 21
_MASK = np.uint64((1 << _CODE_BITS) - 1)


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter by code point; 0 for all other characters."""
    codes = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            codes[code] = ord(letter.lower()[0])
    return codes


def _trigrams(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """(row, packed letter trigrams) of each text; none for a text without letters."""
    letters = _letters()
    row = 0
    while row < len(texts):
        end, chars = row, 0
        while end < len(texts) and (end == row or chars < CHUNK_CHARS):
            chars += len(texts[end] or "")
            end += 1
        joined = "\0\0".join(["", *(t or "" for t in texts[row:end]), ""])
        codes = letters[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
        ends = np.cumsum([2 + len(t or "") for t in texts[row:end]])
        before = np.append(1, ends + 1)[:-1]
        keep = codes > 0
        keep[1:] |= codes[:-1] > 0  # one space after each word
        keep[before] = True  # and one before each text
        place = np.cumsum(keep) - 1
        s = codes[keep].astype(np.uint64)
        grams = (s[:-2] << np.uint64(2 * _CODE_BITS)) | (s[1:-1] << np.uint64(_CODE_BITS)) | s[2:]
        for i, (a, b) in enumerate(zip(place[before], place[ends], strict=True)):
            own = grams[a : max(a, b - 1)]
            yield row + i, own[(own & (_MASK << np.uint64(_CODE_BITS))) > 0]
        row = end


def gram_vectors(grams: np.ndarray) -> np.ndarray:
    """The bound vectors of packed trigrams, as rows of +1 and -1."""
    parts = [(grams >> np.uint64(k * _CODE_BITS)) & _MASK for k in (2, 1, 0)]
    codes, where = np.unique(np.concatenate(parts), return_inverse=True)
    words = codes[:, None] * np.uint64(DIMENSIONS // 64) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = np.unpackbits(mixed(words + np.uint64(1)).view(np.uint8), axis=1)
    bound = np.zeros((len(grams), DIMENSIONS // 8), np.uint8)
    for turn, place in zip((2, 1, 0), where.reshape(3, -1), strict=True):
        bound ^= np.packbits(np.roll(bits, turn, axis=1), axis=1)[place]
    signs = np.unpackbits(bound, axis=1).astype(np.float32)
    signs *= -2
    signs += 1
    return signs


def language_profiles(labelled: DataFrame) -> DataFrame:
    """(lang, dim, value): the prototype of each language, bundled from all rows of (text, lang).

    Rows without a language or without letters teach nothing.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, dict[int, float]] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for row, grams in _trigrams(batch.column(0).to_pylist()):
                if langs[row] is not None and len(grams):
                    own = totals.setdefault(langs[row], {})
                    keys, counts = np.unique(grams, return_counts=True)
                    for key, share in zip(keys.tolist(), (counts / len(grams)).tolist(), strict=True):
                        own[key] = own.get(key, 0.0) + share
        for lang, own in totals.items():
            keys, shares = np.array(list(own), np.uint64), np.array(list(own.values()), np.float32)
            vector = np.zeros(DIMENSIONS)
            for a in range(0, len(keys), 8192):
                vector += shares[a : a + 8192] @ gram_vectors(keys[a : a + 8192])
            yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "dim": np.arange(DIMENSIONS, dtype=np.int32), "value": vector})

    small_batches(labelled.sparkSession)
    partial = labelled.select("text", F.col("lang").cast("string")).where("lang is not null")
    return partial.mapInArrow(bundle, "lang string, dim int, value double").groupBy("lang", "dim").agg(F.sum("value").alias("value"))


def identify(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """All columns of `docs` plus a struct `_language` with lang, score and letters.

    lang is the nearest language and score the cosine with its prototype, from
    0 to 1.  Null texts and texts without letters get `und` and 0, and so does
    every text when there are no profiles; letters tells whether the text has
    any.  Ties go to the first language by name.  The model holds one vector per
    language and is sent to every executor.
    """
    rows = profiles.orderBy("lang", "dim").toPandas()
    langs = sorted(rows["lang"].unique())
    model = rows["value"].to_numpy().reshape(len(langs), DIMENSIONS)
    model = (model / np.maximum(np.linalg.norm(model, axis=1, keepdims=True), 1e-12)).astype(np.float32)
    shared = docs.sparkSession.sparkContext.broadcast((langs, model))

    @F.arrow_udf("struct<lang: string, score: double, letters: boolean>")
    def label(texts: pa.Array) -> pa.Array:
        langs, model = shared.value
        found = [("und", 0.0, False)] * len(texts)
        for rows, keys, counts in _counted(texts.to_pylist()):
            vectors = gram_vectors(keys)
            for row, places, times in zip(rows, *counts, strict=True):
                vector = times @ vectors[places]
                scores = model @ vector / max(float(np.linalg.norm(vector)), 1e-12)
                found[row] = ("und", 0.0, True)
                if len(scores):
                    best = int(np.argmax(scores))
                    found[row] = (langs[best], min(max(float(scores[best]), 0.0), 1.0), True)
        return pa.StructArray.from_arrays(
            [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))],
            ["lang", "score", "letters"],
        )

    # Marked so that a filter on the answer does not run the function a second time.
    return docs.withColumn("_language", label.asNondeterministic()("text"))


def _counted(texts: list[str | None]) -> Iterator[tuple[list[int], np.ndarray, tuple[list[np.ndarray], list[np.ndarray]]]]:
    """Runs of texts with letters: their rows, distinct trigrams, and each text's places and counts in those."""
    held: list[tuple[int, np.ndarray, np.ndarray]] = []
    size = 0
    for row, grams in _trigrams(texts):
        if len(grams):
            keys, counts = np.unique(grams, return_counts=True)
            held.append((row, keys, counts.astype(np.float32)))
            size += len(keys)
        if size > 200_000:
            yield _pooled(held)
            held, size = [], 0
    if held:
        yield _pooled(held)


def _pooled(held):
    keys = np.unique(np.concatenate([k for _, k, _ in held]))
    return [r for r, _, _ in held], keys, ([np.searchsorted(keys, k) for _, k, _ in held], [c for _, _, c in held])


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo `folds`."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def language_report(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every document, learned from the other folds only."""
    out = F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False))
    profiles = language_profiles(docs.where(~out).select("text", "lang"))
    return identify(docs.select("doc_id", out.alias("held_out"), "text"), profiles).select(
        "doc_id", "held_out", F.col("_language.lang").alias("lang_pred"), F.col("_language.score").alias("score")
    )
