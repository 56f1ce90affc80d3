"""The operators applied to whole tables, each as a job of (spark, source_dir).

``source_dir`` holds ``documents``, ``labels``, ``pages``, ``embeddings`` and
``conversations`` as Parquet.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm import (
    curve_packing,
    dialogue_views,
    host_trust,
    language_id,
    merkle_manifest,
    repeated_passages,
    sentencepiece_backend,
    simhash,
    token_alignment,
    toxicity,
    vector_dedup,
    warc_archive,
)
from growthlens.llm.host_trust import SiteRule
from growthlens.llm.language_id import is_held_out

#: Which sites and sections the crawl may keep.
SITE_RULES = [
    SiteRule("allow", "org"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def learn_languages(docs: DataFrame) -> language_id.RankProfiles:
    """Profiles from the labelled documents that aren't held out."""
    return language_id.learn_profiles(docs.where(~is_held_out(F.col("doc_id"))))


def learn_known_languages(docs: DataFrame) -> language_id.KnownLanguages:
    """What tells documents in the labelled languages from all others."""
    return language_id.learn_known_languages(docs.where(~is_held_out(F.col("doc_id"))), learn_languages(docs))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity model from the labels of documents that aren't held out."""
    return toxicity.learn_toxicity(*(table.where(~is_held_out(F.col("doc_id"))) for table in (docs, labels)))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = _table(spark, source_dir, "documents")
    found = language_id.identify_languages(docs, learn_languages(docs))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def judge_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether to keep each page, by the site rules and the links between hosts."""
    return host_trust.judge_urls(_table(spark, source_dir, "pages"), SITE_RULES)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page and list the records read back, without payloads."""
    return warc_archive.archive_pages(_table(spark, source_dir, "pages")).drop("payload")


def encode_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document: their number and checksum, whether
    they decode to the text and agree with the sentencepiece library."""
    encoded = sentencepiece_backend.encode_texts(
        _table(spark, source_dir, "documents"), tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), F.xxhash64("ids").alias("ids_hash"),
                          "restored", "parity")


def rotate_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return dialogue_views.rotate_perspectives(_table(spark, source_dir, "conversations"))


def group_similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of embeddings that have the same label."""
    return vector_dedup.near_duplicates(_table(spark, source_dir, "embeddings"))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = _table(spark, source_dir, "documents")
    model = learn_toxicity(docs, _table(spark, source_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def group_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash of three-word shingles."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def pack_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in sequences of 1,024, with checksums."""
    return curve_packing.piece_checksums(curve_packing.pack_along_curve(
        _table(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats passages of the corpus, and a digest of the rest."""
    found = repeated_passages.remove_repeats(_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def verify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prove every document against the Merkle root of its table. A fifth of
    them are presented in lower case, which only texts without A-Z survive."""
    docs = _table(spark, source_dir, "documents")
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    proved = merkle_manifest.prove_rows(docs.select(
        F.col("doc_id").alias("leaf_id"), F.col("source").alias("group"),
        merkle_manifest.row_digest(*row, F.col("text")).alias("leaf"),
        merkle_manifest.row_digest(*row, F.when(tampered, lowered).otherwise(F.col("text"))).alias("presented")))
    return proved.withColumnRenamed("leaf_id", "doc_id")


def align_tokenizers(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return token_alignment.align_vocabularies(
        _table(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
