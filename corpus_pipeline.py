"""Turns a documents table into packed training sequences, in five stages.

Each stage takes the documents its predecessor kept, is written as Parquet and
read back for the next.  ``run`` applies all of them to ``documents.parquet`` in
a folder that also holds ``labels.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.llm import bpe, dedup, langid, packing, quality, secrets
from cinesift.session import output_root, store

#: Documents with a lower quality score are rejected.
LEAST_QUALITY = 0.5


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; null and empty texts are scored too."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.score("text", model) >= LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, as they hold no letters that a profile knows."""
    profiles = langid.train(docs)
    return docs.where(langid.identify("text", profiles)["known"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each near-duplicate group; rows that share an id stay together."""
    groups = dedup.near_duplicate_groups(docs)
    dropped = store(groups.where("doc_id != group_id").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays and ``n_chars`` follows its text."""
    cleaned = docs.withColumn("text", secrets.without_secrets("text"))
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their place in training sequences."""
    return packing.pack(packing.pieces(docs, bpe.read_ranks()))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("language id", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("secret removal", remove_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    folder = f"{output_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
