"""Prepares a training corpus: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timeweave.llm import exact_dedup, mixing, sentencepiece, similarity_join, toxicity
from timeweave.llm.scratch import Scratch
from timeweave.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the toxicity model rejects."""
    return toxicity.without_toxic(docs, toxicity.fit_on_training_labels(spark, docs, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    scratch = Scratch(spark, "pipeline-copies")
    return exact_dedup.without_duplicates(docs, f"{scratch.path}/index", scratch)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar texts."""
    return similarity_join.one_of_each_class(docs, Scratch(spark, "pipeline-near-copies"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents as often as the source weights ask for, in training order."""
    return mixing.mixed(docs, Scratch(spark, "pipeline-mix"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document of the mix."""
    return sentencepiece.encode(docs, sentencepiece.default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each result written and read back."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    scratch = Scratch(spark, "pipeline")
    for _, stage in STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
