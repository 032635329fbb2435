"""A training corpus from raw documents, in five stages.

1. ``quality``: documents that importance resampling rejects go.
2. ``exact_dedup``: of equal texts one document stays.
3. ``near_dedup``: of each SimHash group one document stays.
4. ``mixing``: documents are repeated or left out until sources have their target sizes.
5. ``packing``: what is left is tokenized and placed in sequences of fixed length.

Each stage takes the documents its predecessor kept and returns them with the
same columns; the last returns the packed pieces.  Stages are joined by Parquet
tables, so a lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwise.llm.exact_dedup import keep_distinct
from cartwise.llm.importance import keep_resampled
from cartwise.llm.mixing import mix_documents
from cartwise.llm.packing import default_tokenizer, pack_sequences
from cartwise.llm.simhash import keep_one_per_group
from cartwise.llm.text import read_table
from cartwise.session import freeze


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_resampled(docs, read_table(spark, folder, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_distinct(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_per_group(docs)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_sequences(docs, default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``; ``labels`` lies beside it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = freeze(stage(spark, docs, folder), name)
    return docs
