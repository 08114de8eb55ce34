"""Preparation of a training corpus: filter, deduplicate, mix and tokenise documents.

Each stage takes the session, the documents its predecessor kept and the folder of the tables,
and returns a DataFrame that is written as Parquet before the next stage reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm import line_templates, mixing, near_copies, sampled_pieces, toxicity
from padron.llm.queries import tokenizer_model
from padron.session import checkpoint_dir


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model trained on the labelled ones does not find toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs across documents."""
    lines = line_templates.drop_recurring_lines(docs)
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return lines.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their place in training order: by slot, then by offset."""
    return mixing.in_mixed_order(docs, mixing.tempered_weights(docs))


def sample_segmentations(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two distinct random segmentations of each document, with its place in training order."""
    return sampled_pieces.sample_pieces(docs, tokenizer_model(), keep=("slot", "offset"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_recurring_lines),
    ("near-dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("sampled segmentation", sample_segmentations),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages one after another over ``documents``; results go to the shared checkpoint folder.

    The last result is returned in training order, which files alone do not keep when they are read.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs.orderBy("slot", "offset", "doc_id", "sample")
