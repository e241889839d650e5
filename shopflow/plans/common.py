"""Helpers shared by the jobs: reading inputs and storing outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopflow.session import new_run_dir
from shopflow.sources.tables import added_path, read_table, table_path, write_rows


def tables(spark: SparkSession, root: str | Sequence[str], *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, job)


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_rows(df, path)
    return spark.read.parquet(path)


def store(spark: SparkSession, df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` of ``out_dir`` and return it read back.

    Reading the written files back cuts the lineage, so later steps and
    retried tasks start from stored data instead of recomputing the job.
    """
    return _written(spark, df, table_path(out_dir, name))


def append_rows(spark: SparkSession, df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write the rows a job adds to an insert-only table.

    Insert-only tables (keys, orders, order lines, import errors, outbox)
    are never rewritten: a run stores just its new rows, so the write grows
    with the run, not the table.  ``read_table`` puts them behind the table
    when it is given the run's folder after the table's.
    """
    return _written(spark, df, added_path(out_dir, name))
