"""Prepare a document collection for training: identify languages, remove near duplicates, mix sources, encode.

Each stage takes (spark, documents, folder) and works on all that the stage before
it kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bytebpe, jaccard, langid, mixing
from starloom.llm.common import staged, table
from starloom.llm.queries import vocabulary


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text has no letter; give the others without a label their language.

    Where no document with letters has a label there is nothing to learn from, and the labels stay null.
    """
    labelled = langid.identify(docs, langid.language_profiles(docs.select("text", "lang")))
    return (
        labelled.where("_language.letters")
        .withColumn("lang", F.coalesce("lang", F.nullif("_language.lang", F.lit("und"))))
        .select(*docs.columns)
    )


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id stay or go together; rows without an id stay.
    """
    groups = jaccard.near_duplicates(docs)
    copies = staged(groups.where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mix(docs, mixing.cyclic_weights(docs)).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bytebpe.encode(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("identify_languages", identify_languages),
    ("remove_near_duplicates", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode_texts", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in `folder`; each stage's result is written before the next reads it."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder))
    return docs
