"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.exact_copies import drop_exact_copies
from ledgerline.llm.mixing import in_mixed_order
from ledgerline.llm.near_copies import drop_near_copies
from ledgerline.llm.packing import added_tokens, pack_documents
from ledgerline.llm.quality_rules import keep_good_documents
from ledgerline.llm.texts import in_file_order, written
from ledgerline.session import read_parquet_in_pieces

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def reads_texts(stage: Stage) -> Stage:
    """``stage`` in a session whose reads of long texts need little memory."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        read_parquet_in_pieces(spark)
        return stage(spark, docs, data_dir)

    return run_stage


@reads_texts
def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the word rules and the perplexity band of their language."""
    return keep_good_documents(docs)


@reads_texts
def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return drop_exact_copies(docs)


@reads_texts
def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_near_copies(docs)


@reads_texts
def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in the order of the mix, which the files keep."""
    return in_mixed_order(docs)


@reads_texts
def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the packed sequences, with their token ids. The sequences
    follow the order of the mix."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    added = added_tokens(f"{vocabulary}.json")
    packed = pack_documents(in_file_order(docs.select("doc_id", "text")), f"{vocabulary}.tiktoken", added=added)
    return packed.select("row.doc_id", *(F.col(c) for c in packed.columns if c != "row"))


STAGES = [
    ("quality", quality),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
