"""From raw documents to tokens: drop toxic texts and copies, mix the sources, encode.

Every stage reads what the one before it kept and writes it as a table, so a
lost executor costs at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import exact_dedup, mixing, near_duplicates, sentencepieces, toxicity
from tidepool.llm.texts import stored
from tidepool.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, does not call toxic."""
    return toxicity.without_toxic(docs, toxicity.learn_toxicity(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics meet their target shares."""
    return mixing.sample_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and where each token ends in its text."""
    return sentencepieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], sentencepieces.MODEL_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
