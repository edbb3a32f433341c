"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes all documents that the one before kept and returns the same
columns; the last returns pieces of documents placed in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.llm.common import numbered, read_documents, written
from classpulse.llm.decontaminate import find_leaks
from classpulse.llm.language import keep_identified, learn_languages
from classpulse.llm.packing import pack_documents
from classpulse.llm.simhash import near_duplicate_groups
from classpulse.llm.suffix_dedup import cut_repeats

ROW = "_pipeline_row"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, learning languages from the labelled ones."""
    return keep_identified(docs, learn_languages(docs))


def _without(docs: DataFrame, found: DataFrame, job: str) -> DataFrame:
    """Numbered documents less those whose number is among the found doc_ids."""
    found = written(found.select(F.col("doc_id").alias(ROW)).distinct(), job)
    return docs.join(found, ROW, "left_anti").drop(ROW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, in the order of the table.

    Documents are told apart by row, so that equal ones leave one copy and
    others stay, whatever their doc_ids.
    """
    docs = numbered(docs, ROW)
    groups = near_duplicate_groups(docs.select(F.col(ROW).alias("doc_id"), "text"))
    return _without(docs, groups.where("doc_id != component_id"), "near-duplicates")


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that an earlier document or place has."""
    return cut_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; others with the same doc_id stay."""
    benchmark = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet"))
    docs = numbered(docs, ROW)
    return _without(docs, find_leaks(docs.select(F.col(ROW).alias("doc_id"), "text"), benchmark), "leaks")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", drop_repeated_strings),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
