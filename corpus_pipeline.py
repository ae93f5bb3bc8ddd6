"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it kept. ``STAGES`` names them in order;
each is a function ``(spark, docs, tables) -> DataFrame``. All but the last
return the columns of ``documents``; the last returns the pieces
of documents with their token ids and places in sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwatch.llm import exact_copies, packing, quality, secrets, similar
from segwatch.llm.shared import documents, shared_folder
from segwatch.llm.token_ids import tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Without documents that are too short, too repetitive or out of line with their language and source."""
    return quality.good_texts(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.distinct_texts(docs, "doc_id")


def near_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that links of 80 % similar sets of five-word shingles connect."""
    return similar.one_of_each(docs, "doc_id", 5, 80)


def secret_scans(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets blotted out of their texts."""
    clean = secrets.without_secrets(docs, "doc_id", "source")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token ids of all documents in sequences of a fixed length."""
    return packing.packed(docs, "doc_id", tokenizer_file(packing.VOCABULARY))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scans", secret_scans),
    ("pack", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is stored in the shared folder and read again, so that a lost executor costs one stage at most."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, tables)
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
