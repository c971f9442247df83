"""Corpus jobs over a tables folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from patronlens.llm import (
    byte_bpe,
    embedding_dedup,
    line_dedup,
    near_dedup,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    token_counts,
    vector_codes,
)
from patronlens.llm.common import table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> bytes:
    """The secret behind surrogates, from ``SURROGATE_KEY``; a fixed one where it is unset."""
    return os.environ.get("SURROGATE_KEY", "patronlens").encode()


def filter_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    return quality_rules.filter_quality(table(spark, root, "documents"))


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that others hold too."""
    return line_dedup.digest(table(spark, root, "documents"))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, to find those over the length limit."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of exact and near copies."""
    return near_dedup.near_duplicates(table(spark, root, "documents"))


def encode_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.round_trip(table(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Learned quality score of every document."""
    return quality_classifier.classify(table(spark, root, "documents"), table(spark, root, "labels"))


def replace_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document with surrogates in place of personal data, and their number."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    return pii.replace_personal_data(documents, surrogate_key(), count="n_replaced")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return embedding_dedup.near_duplicate_vectors(table(spark, root, "embeddings"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding as one byte per part, with what the coding loses."""
    return vector_codes.compress_vectors(table(spark, root, "embeddings"))
