"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, root)``, where
``root`` holds the tables it needs besides ``docs``, and works on all documents
that the step before kept.  ``run`` applies them to ``<root>/documents.parquet``
and writes every step's result to the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.decontamination import drop_contaminated
from shopflow.llm.jobs import read, tokenizer_file
from shopflow.llm.near_duplicates import drop_near_duplicates
from shopflow.llm.packing import pack_documents
from shopflow.llm.personal_data import redact_personal_data
from shopflow.llm.storage import stored
from shopflow.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that a classifier trained on the labelled ones calls toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read(spark, root, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs, size=5, percent=80)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold ten consecutive words of a benchmark item, and cut shorter items out of the others."""
    return drop_contaminated(docs, read(spark, root, "benchmark")).withColumn("n_chars", F.length("text").cast("long"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place all remaining documents in training sequences of 2048 token ids, and return the ids with their places."""
    return pack_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table and return the token ids of each remaining document and where they were packed."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
