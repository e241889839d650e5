"""Intermediate results in the cluster's shared folder, and grouping rows into bounded pieces."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import new_run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffle_files_dropped(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of writes inside go as soon as each write ends, not when the driver collects garbage."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, which cuts the lineage for lost executors."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    with shuffle_files_dropped(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(documents: DataFrame, text: str) -> int:
    """Bytes of all texts, to size pieces of work by."""
    return documents.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0


def by_bucket(bucket: np.ndarray, *values: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """The values of each bucket as raw bytes; ``bucket`` must be sorted."""
    if len(bucket):
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(bucket)]):
            yield int(bucket[lo]), [v[lo:hi].tobytes() for v in values]


def gathered(blobs: list, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of some raw byte strings, and the number of the string each came from."""
    parts = [np.frombuffer(b, kind) for b in blobs]
    if not parts:
        return np.empty(0, kind), np.empty(0, np.int64)
    return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
