"""Prepare a corpus for training: identify languages, drop near duplicates, mask personal data, mix sources, encode.

``run`` applies the stages to the table ``documents`` of a data folder.  Each stage is stored
in the session's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propsync.llm import byte_bpe, language_id, mixing, personal_data, simhash
from propsync.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; learns from the documents' own labels."""
    dictionaries = language_id.language_dictionaries(docs)
    found = language_id.identify(F.col("text"), dictionaries, language_id.usual_margins(docs, dictionaries))
    return docs.where(found["accepted"])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_per_group(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in angle brackets; a changed text gets its new length."""
    spans = personal_data.personal_data(F.col("text"), personal_data.train(docs))
    clean = docs.withColumn("text", personal_data.masked(F.col("text"), spans))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    return mixing.take_mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_vocabulary())


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", without_near_duplicates),
    ("PII", without_personal_data),
    ("mixing sources to target weights", mixed_sources),
    ("byte-level BPE encoding and decoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
