"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables folder).  ``run`` writes what a stage
returns to the shared work folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.llm import line_dedup, near_dedup, packing, pii, quality_classifier
from patronlens.llm.common import materialized, table
from patronlens.llm.queries import surrogate_key, tokenizer_file

SCORE = "__quality_score__"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    machine = quality_classifier.train(docs, table(spark, sf_dir, "labels"))
    return quality_classifier.score(docs, machine, SCORE).where(F.col(SCORE) >= 0.3).drop(SCORE)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    return line_dedup.drop_repeated_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return near_dedup.drop_near_duplicates(docs)


def hide_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return pii.replace_personal_data(docs, surrogate_key())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in training sequences."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near dedup", drop_copies),
    ("personal data", hide_people),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a tables folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
