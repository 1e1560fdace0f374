"""From raw documents to token ids: filter, de-duplicate, decontaminate, encode.

``run(spark, data_dir)`` applies the stages to the documents table in turn. Each stage's result is
written to the shared folder before the next one reads it, so a lost executor never repeats more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.llm.decontamination import cut_passages
from tallyspace.llm.pieces import default_model, encode_texts
from tallyspace.llm.simhash import drop_copies
from tallyspace.llm.storage import free_name, materialize
from tallyspace.llm.toxicity import REJECT_SCORE, learn_toxicity, score_texts
from tallyspace.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit, learned from the labels table."""
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"))
    score = free_name(docs, "toxicity")
    return score_texts(docs, model, score).where(F.col(score) < REJECT_SCORE).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    return drop_copies(docs, width=3, max_bits=2)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages they share with the benchmark table."""
    cut = cut_passages(docs, read_table(spark, data_dir, "benchmark"))
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids in place of texts; ``lossless`` tells that they decode to the text."""
    return encode_texts(docs, default_model()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pipeline over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
