"""A corpus pipeline: from raw documents to a mix of clean, unique documents as token ids.

``run`` applies the stages to the ``documents`` table. Every stage's result is written to shared storage and read
back, so a lost executor repeats a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placepulse.llm import languages, mixing, near_duplicates, personal_data, pieces
from placepulse.sources.raw import read_table
from placepulse.sources.scratch import materialize


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return languages.in_known_language(docs)


def unique_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def private_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask personal data and the words that reveal it."""
    return personal_data.sanitise(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return mixing.mixed_corpus(docs)


def tokenised(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add each document's piece ids and put the text decoded from them in place of the original."""
    vocabulary = pieces.Vocabulary.read(pieces.default_model_path())
    return pieces.encode_documents(docs, vocabulary, decoded="text")


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", unique_documents),
    ("personal data", private_documents),
    ("source mix", mixed_sources),
    ("token pieces", tokenised),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The result of the last stage over all documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir))
    return docs
