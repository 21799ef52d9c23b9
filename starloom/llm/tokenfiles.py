"""Token-id shard files with keyed access through a minimal perfect hash index.

A shard file holds the raw ids of consecutive documents in ascending key order,
and an index.  A minimal perfect hash gives every key of the shard its own slot
without storing keys; the slot holds a fingerprint, which rejects unknown keys,
and the place and number of the document's ids.  A lookup reads a constant
number of index entries.

All numbers in a file are little-endian:

| Part | Content |
|---|---|
| header | `HEADER`: mark, order of the shard, first and last key, counts, bytes per id |
| levels | 4 bytes each: bits of each level of the hash |
| bits | the levels' bits, packed; the set bits number the slots |
| slots | `SLOT` per key: fingerprint, number of ids, first id |
| ids | 2 bytes each if the vocabulary allows it, else 4 |

Files are written and read by Spark, so they may lie in any store it reaches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm.common import staged
from starloom.llm.words import mixed

MARK = b"IDSHARD1"
HEADER = np.dtype([
    ("mark", "S8"), ("part", "<i4"), ("number", "<i4"), ("first_key", "<i8"), ("last_key", "<i8"),
    ("keys", "<u4"), ("levels", "<u4"), ("ids", "<u8"), ("id_bytes", "<u4"),
])
SLOT = np.dtype([("fingerprint", "<u4"), ("n_ids", "<u4"), ("start", "<u8")])
#: A shard is closed at this many bytes of ids.
SHARD_BYTES = 8_000_000
#: Words whose ids a worker remembers.
MEMO_WORDS = 800_000
_MARK = "\x01"


def _hashed(keys: np.ndarray, level: int) -> np.ndarray:
    return mixed(keys.view(np.uint64) ^ mixed(np.array([level + 1], np.uint64)))


def build_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bits per level, bits) of a minimal perfect hash of distinct 64-bit keys.

    At each level the keys that fall on a place of their own set its bit; the
    others go on to the next level.
    """
    sizes, levels, left = [], [], keys
    while len(left):
        size = 2 * len(left) + 1
        place = (_hashed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        left = left[~alone[place]]
    return np.array(sizes, "<u4"), np.concatenate(levels) if levels else np.zeros(0, bool)


def slots_of(keys: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Slot of each key; -1 for a key that is surely not in the hash."""
    rank = np.cumsum(bits) - 1
    slots, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(sizes.astype(np.int64)):
        place = start + (_hashed(keys[left], level) % np.uint64(size)).astype(np.int64)
        hit = bits[place]
        slots[left[hit]] = rank[place[hit]]
        left, start = left[~hit], start + size
    return slots


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_hashed(keys, 1 << 20) >> np.uint64(32)).astype("<u4")


def pack_shard(part: int, number: int, keys: list[int | None], texts: list[bytes], id_bytes: int) -> bytes:
    """The content of one shard file; `texts` are the documents' packed ids, in key order."""
    lengths = np.array([len(t) // id_bytes for t in texts], np.int64)
    starts = np.cumsum(lengths) - lengths
    rows = np.array([i for i, k in enumerate(keys) if k is not None], np.int64)
    known, first = np.unique(np.array([keys[i] for i in rows], np.int64), return_index=True)
    rows = rows[first]
    sizes, bits = build_hash(known)
    slots = np.zeros(len(known), SLOT)
    place = slots_of(known, sizes, bits)
    slots["fingerprint"][place], slots["n_ids"][place], slots["start"][place] = _fingerprint(known), lengths[rows], starts[rows]
    ends = (known[0], known[-1]) if len(known) else (0, -1)
    header = np.array([(MARK, part, number, *ends, len(known), len(sizes), lengths.sum(), id_bytes)], HEADER)
    return b"".join([header.tobytes(), sizes.tobytes(), np.packbits(bits).tobytes(), slots.tobytes(), *texts])


def open_shard(content: bytes) -> tuple[np.void, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(header, bits per level, bits, slots, ids) of a shard file."""
    header = np.frombuffer(content, HEADER, 1)[0]
    at = HEADER.itemsize
    sizes = np.frombuffer(content, "<u4", header["levels"], at)
    at += sizes.nbytes
    packed = (int(sizes.sum()) + 7) // 8
    bits = np.unpackbits(np.frombuffer(content, np.uint8, packed, at))[: int(sizes.sum())].astype(bool)
    at += packed
    slots = np.frombuffer(content, SLOT, header["keys"], at)
    ids = np.frombuffer(content, f"<u{header['id_bytes']}", int(header["ids"]), at + slots.nbytes)
    return header, sizes, bits, slots, ids


@cache
def _memo(tokenizer: str) -> tuple[Tokenizer, dict[str, bytes], re.Pattern[str]]:
    """(tokenizer, ids of words, pattern of its added tokens in lower case) of this worker."""
    encoder = Tokenizer.from_str(tokenizer)
    added = [re.escape(t.content.lower()) for t in encoder.get_added_tokens_decoder().values()]
    return encoder, {}, re.compile("|".join(added) or "(?!)")


@cache
def _keeps_letters(encoder: Tokenizer) -> bool:
    """Whether the tokenizer hands words of the letters a to z to its model as they are."""
    words = [ascii_lowercase, *ascii_lowercase]
    return all([token.id for token in encoder.model.tokenize(w)] == encoder.encode(w, add_special_tokens=False).ids for w in words)


def _encoded(encoder: Tokenizer, words: list[str], kind: str) -> dict[str, bytes]:
    """Packed ids of each word; those of the letters a to z need only the tokenizer's model."""
    plain = [w for w in words if w.isascii() and w.isalpha()] if _keeps_letters(encoder) else []
    model = encoder.model
    found = {w: np.array([token.id for token in model.tokenize(w)], kind).tobytes() for w in plain}
    others = [w for w in words if w not in found]
    return found | dict(zip(others, _encoded_together(encoder, others, kind), strict=True))


def _encoded_together(encoder: Tokenizer, words: list[str], kind: str) -> list[bytes]:
    """Packed ids of each word; many words are encoded at once, with a mark between them that is one token."""
    found = []
    mark = encoder.encode(_MARK, add_special_tokens=False).ids
    size = np.dtype(kind).itemsize
    for at in range(0, len(words), 200):
        part = words[at : at + 200]
        ids = np.array(encoder.encode(f" {_MARK} ".join(part), add_special_tokens=False).ids, kind)
        marks = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else []
        if len(marks) == len(part) - 1:
            packed = ids.tobytes()
            starts, ends = [0, *(size * (marks + 1)).tolist()], [*(size * marks).tolist(), len(packed)]
            found += [packed[i:j] for i, j in zip(starts, ends, strict=True)]
        else:  # a word holds the mark itself
            found += [np.array(encoder.encode(w, add_special_tokens=False).ids, kind).tobytes() for w in part]
    return found


def _without_marks(word: str) -> str:
    """The word up to its last letter or number if only punctuation follows, which is a token of its own then."""
    core = word.rstrip(".,!?;:*%$#&|")
    return core if core and core[-1].isalnum() else word


def packed_ids(texts: list[str | None], tokenizer: str, kind: str) -> Iterator[bytes]:
    """Packed ids of each text.

    The tokenizer must lower-case, drop white space, treat words apart and split
    letters from punctuation.  A text's ids are then its words' ids in order, and
    each word is encoded once and remembered.  Added tokens such as an end mark are
    found in the text as written, so a text that may hold one is encoded whole.
    """
    encoder, memo, added = _memo(tokenizer)
    for at in range(0, len(texts), 1000):
        lower = pc.ascii_lower(pa.array([text or "" for text in texts[at : at + 1000]], pa.string()))
        whole = {i for i, text in enumerate(lower.to_pylist()) if added.search(text)}
        if whole:
            lower = pa.array(["" if i in whole else text for i, text in enumerate(lower.to_pylist())], pa.string())
        split = pc.ascii_split_whitespace(lower)
        places = split.flatten().dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(memo) > MEMO_WORDS:
            memo.clear()
        new = {w: _without_marks(w) for w in words if w not in memo}
        parts = [w for w in {*new.values(), *(w[len(c) :] for w, c in new.items() if len(c) < len(w))} if w not in memo]
        memo.update(_encoded(encoder, parts, kind))
        memo.update({w: memo[c] + memo[w[len(c) :]] for w, c in new.items() if len(c) < len(w)})
        ids = pa.array([memo[w] for w in words], pa.large_binary()).take(places.indices)
        # the ids of all words lie one after another, so those of a text are one piece
        starts = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1, 8 * ids.offset)
        ends = starts[split.offsets.to_numpy() - split.offsets[0].as_py()].tolist()
        packed = memoryview(ids.buffers()[2] or b"")
        for i in range(len(lower)):
            if i in whole:
                yield np.array(encoder.encode(texts[at + i], add_special_tokens=False).ids, kind).tobytes()
            else:
                yield bytes(packed[ends[i] : ends[i + 1]])


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append `end_id`, and write shard files in ascending doc_id order to `path`.

    `tokenizer` is the content of a tokenizer file.  Null texts are empty.
    Documents without an id come first and no key finds them; of documents that
    share an id, the key finds the first.
    """
    id_bytes = 2 if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, kind = TaskContext.get().partitionId(), 0, f"<u{id_bytes}"
        end = np.array([end_id], kind).tobytes()
        keys, texts, size = [], [], 0
        for batch in batches:
            found = packed_ids(batch.column(1).to_pylist(), shared.value, kind)
            for key, ids in zip(batch.column(0).to_pylist(), found, strict=True):
                keys.append(key)
                texts.append(ids + end)
                size += len(texts[-1])
                if size >= SHARD_BYTES:
                    yield pa.RecordBatch.from_pydict({"content": [pack_shard(part, number, keys, texts, id_bytes)]})
                    keys, texts, size, number = [], [], 0, number + 1
        if keys:
            yield pa.RecordBatch.from_pydict({"content": [pack_shard(part, number, keys, texts, id_bytes)]})

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(pack, "content binary")
        # The text writer puts a column's bytes into the file as they are; one row makes one file.
        .select(F.col("content").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .text(path)
    )


def read_by_key(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each distinct key that the shard files at `path` hold.

    start counts the ids of all documents before; ids_crc32 is the checksum of
    the ids as little-endian 32-bit integers.  Ids are read where the files are
    and never moved; each shard's index and its share of the keys meet in one
    task.  The shards' key ranges, one row a file, go through Spark's driver.
    """

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                content = content.as_py()
                header, _, _, slots, ids = open_shard(content)
                ids = memoryview(ids.astype("<u4").tobytes())
                sums = [crc32(ids[4 * a : 4 * (a + n)]) for a, n in zip(slots["start"].tolist(), slots["n_ids"].tolist(), strict=True)]
                index = content[: len(content) - 1 - int(header["ids"]) * int(header["id_bytes"])]
                yield pa.RecordBatch.from_pydict({
                    "part": [int(header["part"])], "number": [int(header["number"])], "n_keys": [int(header["keys"])],
                    "last_key": [int(header["last_key"])], "n_ids": [int(header["ids"])],
                    "index": [index], "sums": [np.array(sums, "<u4").tobytes()],
                })

    shards = staged(
        spark.read.format("binaryFile").load(path).select("content").mapInArrow(
            summary, "part long, number long, n_keys long, last_key long, n_ids long, index binary, sums binary"
        )
    )
    order = shards.select("part", "number", "n_keys", "last_key", "n_ids").toPandas().sort_values(["part", "number"])
    order["before"] = order["n_ids"].cumsum() - order["n_ids"]
    held = order[order["n_keys"] > 0].reset_index(drop=True)
    last_keys = held["last_key"].to_numpy(np.int64)

    @F.pandas_udf("long")
    def shard_number(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(last_keys, key.to_numpy(np.int64)))

    places = spark.createDataFrame(
        [(i, int(r.part), int(r.number), int(r.before)) for i, r in enumerate(held.itertuples())],
        "shard long, part long, number long, before long",
    )

    def look_up(keys: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        own = keys["doc_id"].to_numpy(np.int64)
        if not len(own) or not len(shard):
            return pd.DataFrame({"doc_id": own[:0], "start": own[:0], "n_tokens": own[:0], "ids_crc32": own[:0]})
        found = shard.iloc[0]
        _, sizes, bits, slots = _open_index(found["index"])
        place = slots_of(own, sizes, bits)
        hit = place >= 0
        hit[hit] = slots["fingerprint"][place[hit]] == _fingerprint(own[hit])
        own, place = own[hit], place[hit]
        return pd.DataFrame({
            "doc_id": own,
            "start": slots["start"][place].astype(np.int64) + int(found["before"]),
            "n_tokens": slots["n_ids"][place].astype(np.int64),
            "ids_crc32": np.frombuffer(found["sums"], "<u4")[place].astype(np.int64),
        })

    wanted = keys.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
    return (
        wanted.withColumn("shard", shard_number("doc_id"))
        .groupBy("shard")
        .cogroup(shards.join(places, ["part", "number"]).select("shard", "before", "index", "sums").groupBy("shard"))
        .applyInPandas(look_up, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def _open_index(index: bytes) -> tuple[np.void, np.ndarray, np.ndarray, np.ndarray]:
    header = np.frombuffer(index, HEADER, 1)[0].copy()
    return open_shard(index + b"\0" * (int(header["ids"]) * int(header["id_bytes"])))[:4]
