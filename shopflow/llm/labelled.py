"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 8  # Spark cuts each part before the shuffle only up to 1000 rows a part


def labelled_sample(documents: DataFrame, labels: DataFrame, id_column: str, text_column: str,
                    label_column: str, per_class: int) -> DataFrame:
    """``(id, text, label)`` of at most ``per_class`` documents of each label, chosen by a hash of the id.

    Rows without id, text or label are left out; of repeated ids one row stays.
    """
    rows = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).where(
        "id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label"))
    order = Window.partitionBy("label", F.pmod(F.xxhash64("id"), F.lit(PARTS))).orderBy(F.xxhash64("id", F.lit(1)), "id")
    chosen = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= max(1, per_class // PARTS)).drop("n")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    # The sample has a fixed largest size, so it can be sent to every task.
    return texts.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text"), F.first("label").alias("label"))
