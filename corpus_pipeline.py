"""From raw documents to packed training sequences.

Toxic documents go, repeated lines go, one document of each near-duplicate
group stays, personal data is replaced, and what is left is packed.  Each
stage reads the Parquet table that the one before it wrote, so a failed run
loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.jaccard import drop_near_duplicates
from orderflow.llm.lines import drop_emptied, drop_repeated_lines
from orderflow.llm.packing import pack_documents
from orderflow.llm.privacy import remove_personal_data
from orderflow.llm.shared import keep, read_table
from orderflow.llm.toxicity import drop_toxic


def _recount(docs: DataFrame) -> DataFrame:
    """n_chars of texts that a stage has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; one with nothing of its own left is a copy and goes."""
    left = keep(drop_repeated_lines(docs), "remaining-lines")
    return _recount(drop_emptied(left).select(*docs.columns))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _recount(remove_personal_data(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to the ``documents`` table and returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
