"""Prepare a text corpus for training: raw documents in, packed sequences out.

Each stage takes (spark, docs, tables_dir), works on all rows that the one
before kept, and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.llm.language import UNKNOWN, identify_languages, learn_languages
from salesmith.llm.mixing import flattened_weights, mix_sources
from salesmith.llm.near_copies import near_copies
from salesmith.llm.packing import pack_documents
from salesmith.llm.repeats import remove_repeats
from salesmith.llm.tables import source_table, staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; lang becomes the recognised one."""
    found = identify_languages(docs, learn_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_copies(docs).where("first_of_class").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    cut = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give all documents a slot and place, an order that follows the sources' target weights."""
    mixed = mix_sources(docs, flattened_weights(docs))
    return mixed.repartitionByRange("slot", "place_in_slot").sortWithinPartitions("slot", "place_in_slot")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences, numbered in the order of the mixture."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), order=["slot", "place_in_slot"])


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = source_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
