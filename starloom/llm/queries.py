"""Queries that apply each training-data operator to its whole table.

Each takes (spark, folder), where the folder holds the Parquet tables.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bytebpe, hmm, jaccard, langid, licenses, mainhtml, mixing, neighbours, phrases, sharding, tokenfiles, topk, turntrie
from starloom.llm.common import table
from starloom.llm.vectors import usable
from starloom.session import ensure_checkpoint_dir


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, from `folder` or else the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, with at most three repetitions."""
    docs = table(spark, folder, "documents")
    return mixing.mixing_report(docs, mixing.cyclic_weights(docs), max_epochs=3.0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents connected by a shingle similarity of at least 0.75."""
    return jaccard.near_duplicates(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 16, its slot there, and its shard if a seventeenth were added."""
    return sharding.shard_report(table(spark, folder, "documents"), shards=16)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is held out from learning."""
    return langid.language_report(table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids as shard files, and read every document back by its key."""
    docs = table(spark, folder, "documents")
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    tokenfiles.write_shards(docs, path, vocabulary("word_bpe_49k.json").decode(), end_id=2)
    return tokenfiles.read_by_key(spark, path, docs)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes decoded from them."""
    return bytebpe.round_trip(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    vectors = topk.scaled(usable(table(spark, folder, "embeddings"), "embedding"))
    return topk.top_inner_products(vectors, vectors.where("id % 50 = 0"), k=5)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector among all others."""
    vectors = usable(table(spark, folder, "embeddings"), "embedding", allow_zero=False)
    return neighbours.nearest(vectors, vectors.where("id % 20 = 0"), k=20)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by word counts alone and by a hidden Markov model."""
    return hmm.score_report(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = table(spark, folder, "pages")
    texts = mainhtml.main_text(pages, mainhtml.style_trees(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together most."""
    return phrases.top_phrases(table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return licenses.license_report(table(spark, folder, "documents"))


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Which first turns conversations share, once each hundred of them opens like its first one."""
    return turntrie.trie(turntrie.with_shared_openings(turntrie.turn_names(table(spark, folder, "conversations"))))
