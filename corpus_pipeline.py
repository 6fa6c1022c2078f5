"""Turns raw documents into a training corpus.

Each stage takes all documents that the one before kept: toxic documents go, one
document of each near-duplicate group stays, documents with benchmark passages go,
personal data is replaced, and the sources are mixed to their target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.llm import decontamination, near_dedup, private_data, source_mix, toxicity
from orrery.llm.tables import saved
from orrery.sources.tables import read_table

#: The toxicity from which a document is rejected.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity bound, by a classifier learned from the labelled ones."""
    weights = toxicity.fit(docs, toxicity.learning_labels(read_table(spark, folder, "labels")))
    return docs.where(toxicity.probability(weights) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group that shares 80 percent of its five-word runs."""
    copies = near_dedup.near_duplicates(docs, shingle=5, percent=80).where("not kept").select("doc_id")
    return docs.join(saved(copies, "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    hits = decontamination.benchmark_hits(docs, read_table(spark, folder, "benchmark")).where("n_hit > 0").select("doc_id")
    return docs.join(saved(hits, "contaminated"), "doc_id", "left_anti").select(*docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it replaced."""
    return private_data.remove_private_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: one row for each time a document is taken."""
    return source_mix.mixed_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", replace_private_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is a table in the shared folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
