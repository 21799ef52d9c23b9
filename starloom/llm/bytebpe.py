"""Byte-level BPE encoding of whole texts, and decoding back to bytes.

Long texts are cut into overlapping chunks that are split into pre-tokens in
parallel.  A chunk that starts inside a pre-token finds the true boundaries
again after a few characters; where it agrees with the chunk before it, the
text can be cut without changing a single token.  The pieces between such cuts
are encoded in parallel and put together per document.  Short texts are one
piece.  Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import small_batches, staged

#: How text splits into pre-tokens before the merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a chunk, and by how many it overlaps the next one.
CHUNK_CHARS, OVERLAP_CHARS = 32_768, 1_024


@cache
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content (base64 token and rank per line)."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def boundaries(chunk: str) -> Iterator[int]:
    """Starts of pre-tokens at which a chunk may be cut.

    A run of white space splits by what follows it, so only boundaries after
    another character qualify.
    """
    for match in regex.finditer(PATTERN, chunk):
        start = match.start()
        if start and not chunk[start - 1].isspace():
            yield start


def stitches(chunks: Iterable[tuple[int, list[int], list[int]]]) -> list[int]:
    """Where to cut a text, from (number, boundaries in the first overlap, in the last overlap) per chunk, in order.

    Neighbours without a common boundary stay together.
    """
    cuts, last = [], set()
    for _, head, tail in chunks:
        common = [x for x in head if x in last]
        cuts += common[:1]
        last = set(tail)
    return cuts


def _chunk_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for k, start in enumerate(range(0, len(text), CHUNK_CHARS)):
                yield pa.RecordBatch.from_pydict(
                    {"row": [row], "k": [k], "chunk": [text[start : start + CHUNK_CHARS + OVERLAP_CHARS]]}
                )


def _find_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        heads, tails = [], []
        for k, chunk in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            found = [*boundaries(chunk)]
            heads.append([k * CHUNK_CHARS + x for x in found if x <= OVERLAP_CHARS])
            tails.append([k * CHUNK_CHARS + x for x in found if x >= CHUNK_CHARS])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
            names=["row", "k", "head", "tail"],
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text, chunks in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            cuts = [0, *stitches((c["k"], c["head"], c["tail"]) for c in chunks), len(text)]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                yield pa.RecordBatch.from_pydict({"row": [row], "k": [k], "piece": [text[a:b]]})


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids): the token ids of every text, without special tokens, equal to encoding it whole.

    Null and empty texts have no ids.  One row comes back per input row; other
    columns are ignored.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def ids(column: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = encoding(shared.value)
            for batch in batches:
                for at in range(0, batch.num_rows, 64):
                    part = batch.slice(at, 64)
                    found = pa.array([encoder.encode_ordinary(t or "") for t in part.column(column).to_pylist()], pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([*part.columns[:column], found], names=[*part.schema.names[:column], "ids"])

        return run

    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.length("text"), F.lit(0)) > CHUNK_CHARS
    short = docs.where(~is_long).mapInArrow(ids(1), f"doc_id {kind}, ids array<int>")
    long = staged(docs.where(is_long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"))
    chunks = (
        long.select("row", "text")
        .mapInArrow(_chunk_bounds, "row long, k long, chunk string")
        .repartition("row", "k")
        .mapInArrow(_find_boundaries, "row long, k long, head array<long>, tail array<long>")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("k", "head", "tail"))).alias("chunks"))
    )
    pieces = (
        long.join(chunks, "row")
        .select("row", "text", "chunks")
        .mapInArrow(_cut, "row long, k long, piece string")
        .repartition("row", "k")
        .mapInArrow(ids(2), "row long, k long, ids array<int>")
        .groupBy("row")
        .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("k", "ids"))), lambda p: p["ids"])).alias("ids"))
    )
    return short.unionByName(long.select("row", "doc_id").join(pieces, "row").select("doc_id", "ids"))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """All columns of `encoded` plus `decoded`: the joined raw bytes of the ids (empty for none)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def text_bytes(ids):
        decode_one = encoding(shared.value).decode_bytes
        return ids.map(lambda x: decode_one(x.tolist()) if x is not None else b"")

    return encoded.withColumn("decoded", text_bytes("ids"))


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: number of ids, SHA-256 of the decimal ids joined by a space, and of the decoded bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_one = encoding(shared.value).decode_bytes
        for batch, at in ((batch, at) for batch in batches for at in range(0, batch.num_rows, 64)):
            part = batch.slice(at, 64)
            ids = part.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([sha256(" ".join(map(str, x)).encode()).hexdigest() for x in ids]),
                    pa.array([sha256(decode_one(x)).hexdigest() for x in ids]),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return encode(docs, ranks).mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
