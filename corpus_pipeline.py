"""A document corpus made ready for training, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the data folder, and returns documents with the same columns; the last one
returns their tokens and their places in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import byte_bpe, language_id, line_dedup, shingle_join, source_mixing
from tessera.session import scratch_path
from tessera.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    return language_id.keep_identified(docs, language_id.fit_on(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of three-line passages, and documents that are nothing else."""
    return line_dedup.drop_copied_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return shingle_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay all documents out in an order that holds the target weights of the sources."""
    return source_mixing.in_mixed_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and its ``position`` in the mix, by which training reads them."""
    return byte_bpe.tokenize(source_mixing.with_position(docs), byte_bpe.default_rank_file()).drop("text")


STAGES = [
    ("language identification", identify_languages),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
