"""Prepare a corpus for training: from raw documents to token files, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns the documents that it keeps; the last one
returns where each document lies in the token files.  ``run`` stores every
stage's result in the cluster's shared folder, so a later stage never repeats
an earlier one, and lost executors cost no more than their own tasks.

    language_id            drops texts in none of the learned languages
    near_duplicates        keeps the document with the smallest id of each group
    decontamination        drops documents that repeat passages of the benchmark
    source_mixing          thins out over-represented sources towards target weights
    token_files            encodes and writes what is left

A NULL or empty text has no language and goes in the first stage.  Rows that
share a ``doc_id`` stay or go together.  Extra columns are carried along, and an
empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontaminate, language_id, mixing, queries, simhash
from shelfwise.llm.common import documents, store

#: The mixture keeps this share of the tokens, and no document twice.
MIXED_SHARE = 0.9
#: Words that an encoding task keeps: few, as the workers of the earlier stages hold memory too.
KNOWN_WORDS = 300_000


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language_id.keep_known_languages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    groups = simhash.near_duplicates(docs)
    repeats = groups.where("doc_id != component_id").select(F.col("doc_id").alias("repeated_id")).distinct()
    return docs.join(repeats, docs["doc_id"] == repeats["repeated_id"], "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    mixed = mixing.mix(docs, queries.source_tree(), queries.MIXTURE, budget=MIXED_SHARE, max_epochs=1)
    return mixed.select(*docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return queries.encoded_boundaries(docs, KNOWN_WORDS)


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("source_mixing", mixed_sources),
    ("token_files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
