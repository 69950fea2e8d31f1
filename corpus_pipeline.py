"""Prepare a corpus for training: identify languages, drop near copies and benchmark passages, mix and shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.llm import decontamination, language, mixing, sharding, simhash
from pulseboard.sources.storage import new_run_dir, write_snapshot


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language; the letter model is fitted on the labelled documents of the whole table."""
    return language.keep_identified(docs, language.letter_model_of(spark.read.parquet(f"{sf_dir}/documents.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs, simhash.SHINGLE_WORDS, simhash.MAX_BITS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that share no passage with the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents into training order, each as often as its source's weight asks for."""
    return mixing.mix(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``position`` in training and its ``shard``; a shard holds its documents in that order."""
    sharded = sharding.shard_documents(mixing.training_positions(docs))
    return sharded.repartitionByRange("shard", "position").sortWithinPartitions("shard", "position")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, sf_dir), new_run_dir(spark, f"corpus_{name}"))
    return docs
