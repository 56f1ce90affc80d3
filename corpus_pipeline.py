"""From raw documents to packed training sequences.

Toxic documents and those without a recognisable language go, one document of
each near-duplicate group stays, and the rest is packed. Each stage reads what
its predecessor wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens.llm import jobs, simhash
from growthlens.llm.curve_packing import pack_along_curve
from growthlens.llm.filtering import keep_texts
from growthlens.llm.storage import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents more likely harmless than toxic."""
    model = jobs.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return keep_texts(docs, lambda text: model.score(text) < 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; letter noise, encoded data,
    other languages and texts without a letter go. If no document is labelled,
    all that have a letter stay."""
    return keep_texts(docs, jobs.learn_known_languages(docs).accepts)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each near-duplicate group."""
    return simhash.keep_representatives(docs, shingle_words=3, max_bits=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1,024 tokens, one row per piece of a document."""
    return pack_along_curve(docs, jobs.tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
