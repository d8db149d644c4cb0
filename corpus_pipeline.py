"""Prepare a document corpus for training: clean, deduplicate, pack.

Each stage takes the documents that the stage before kept and returns those it
keeps, as a table of the same columns; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.common import documents, stored
from ledgerlens.llm.near_duplicates import keep_one_of_each_group
from ledgerlens.llm.packing import pack
from ledgerlens.llm.passages import remove_repeated_passages
from ledgerlens.llm.tokenizing import tokenizer_file
from ledgerlens.llm.toxicity import score_toxicity, train


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the labelled examples do not mark as toxic."""
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one has."""
    return remove_repeated_passages(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents in sequences of 2048."""
    # The workers still hold memory of the stages before.
    return pack(docs, tokenizer_file("word_bpe_49k.json"), remembered=120_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each result is stored and read again."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus_{name}")
    return docs
