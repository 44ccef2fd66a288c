"""Prepare a document corpus for training a language model, stage by stage.

Documents without a main language go, one of each group of near duplicates stays, passages that
other documents have too are cut, documents with benchmark questions go, and what is left is packed
into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.llm.benchmark_leaks import without_leaks
from bracketry.llm.language_mix import in_one_language
from bracketry.llm.near_duplicates import keep_one_of_each
from bracketry.llm.packing import pack
from bracketry.llm.repeated_passages import remove_repeats
from bracketry.llm.tables import saved


def keep_one_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return in_one_language(docs, held_out=F.lit(False))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_repeats(docs, length_col="n_chars")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs)


STAGES = [
    ("language", keep_one_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is saved before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
