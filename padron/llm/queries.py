"""Each operator over the whole of its table, with production parameters.

Every function takes a session and the folder of the tables ``documents``, ``labels``, ``pages`` and
``embeddings``.  Those that need a tokenizer take the SentencePiece model's file; by default it is
looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.llm import disclosure, exact_copies, fill_in_middle, filter_audit, line_templates, main_text, mixing, near_copies, neighbours
from padron.llm import repeated_passages, sampled_pieces, token_counts, toxicity

HELD_OUT = "crc32(cast(doc_id AS string)) % 5 = 0"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_model(path: str | None = None) -> bytes:
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training order of all documents: (slot, offset) interleaves the sources by tempered weights."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, mixing.tempered_weights(docs))
    return mixed.select("row.doc_id", "row.source", "block", "slot", "offset")


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies of each document, and whether it is the one that stays."""
    return near_copies.near_copy_groups(_table(spark, tables_dir, "documents"))


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of each document, and whether it is the one that stays."""
    return exact_copies.mark_exact_copies(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing passages that occur elsewhere takes from and leaves of each document."""
    left = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    # A cut may fall within a character; what is left of it can't be shown as text.
    return left.select("*", F.make_valid_utf8(F.col("kept").cast("string")).alias("text")).drop("kept")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled four fifths that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.fit(docs.where(f"NOT ({HELD_OUT})"), _table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", "predicted", "segments")


def document_token_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of each document, whether they exceed 4096, and how much text fits."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer_model(model_file))


def sampled_document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Two distinct random segmentations of each document."""
    return sampled_pieces.sample_pieces(_table(spark, tables_dir, "documents"), tokenizer_model(model_file))


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each page."""
    return main_text.main_text(_table(spark, tables_dir, "pages"))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines whose template recurs across documents."""
    lines = line_templates.drop_recurring_lines(_table(spark, tables_dir, "documents"))
    return lines.select("row.doc_id", "n_lines", "n_removed", "text")


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut for filling in its middle, with hashes of the result and of the text rebuilt from it."""
    examples = fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source, step by step, in every order."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document, counted by kind and as spans, with the words that would reveal it."""
    found = disclosure.remove_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = list(disclosure.PATTERNS)
    items = F.filter("spans", lambda s: s["kind"] < len(kinds))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(kinds)]
    return found.select(
        "row.doc_id", *counts, F.sha2(disclosure.spans_as_text(items), 256).alias("base_sha256"), disclosure.spans_as_text(F.col("spans")).alias("spans")
    )
