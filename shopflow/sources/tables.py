"""Stored shop tables: their schemas, and reading and writing them as Parquet.

Every table is read with an explicit schema so that a missing or extra file
column fails loudly instead of changing types.  Money is decimal(12,2),
weight decimal(9,3), times are UTC timestamps.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
WEIGHT = T.DecimalType(9, 3)


_SIMPLE_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
}


def _type(name: str) -> T.DataType:
    match = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if match:
        return T.DecimalType(int(match.group(1)), int(match.group(2)))
    return _SIMPLE_TYPES[name]


def _schema(spec: str) -> T.StructType:
    """Build a flat schema from ``"name type, name type, ..."`` text."""
    fields = re.split(r",\s*(?![^()]*\))", spec)
    return T.StructType([T.StructField(f.split()[0], _type(f.split()[1]), True) for f in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        "id bigint, sku string, name string, description string, category string, "
        "price decimal(12,2), stock int, weight_kg decimal(9,3), version int, "
        "deleted_at timestamp, created_at timestamp, updated_at timestamp"),
    "product_changes": _schema(
        "seq bigint, ts timestamp, action string, sku string, name string, description string, "
        "category string, price string, stock string, weight_kg string, version string"),
    "import_jobs": _schema(
        "id string, file_reference string, original_filename string, status string, "
        "total_rows int, accepted_rows int, rejected_rows int, created_at timestamp, "
        "completed_at timestamp"),
    "feed_rows": _schema(
        "seq bigint, ts timestamp, import_job_id string, row_number int, raw_line string, "
        "name string, sku string, description string, category string, price string, "
        "stock string, weight_kg string"),
    "import_errors": _schema(
        "id bigint, import_job_id string, row_number int, raw_line string, error_reason string"),
    "purchases": _schema(
        "seq bigint, ts timestamp, sku string, quantity int, payment_token string, "
        "idempotency_key string"),
    "payments": _schema("idempotency_key string, payment_outcome string, reason string"),
    "shop_orders": _schema(
        "id string, status string, total_amount decimal(12,2), payment_token string, "
        "idempotency_key string, created_at timestamp"),
    "order_lines": _schema(
        "id bigint, order_id string, product_sku string, quantity int, unit_price decimal(12,2)"),
    "idem_keys": _schema(
        "key string, request_hash string, response_snapshot string, status string, "
        "created_at timestamp"),
    "outbox_events": _schema(
        "id bigint, aggregate_type string, aggregate_id string, event_type string, topic string, "
        "payload string, status string, retry_count int, created_at timestamp, "
        "processed_at timestamp"),
    "delivery_attempts": _schema("seq bigint, ts timestamp, event_id bigint, succeeded boolean"),
}

PRODUCT_COLUMNS = SCHEMAS["products"].fieldNames()
ORDER_COLUMNS = SCHEMAS["shop_orders"].fieldNames()
OUTBOX_COLUMNS = SCHEMAS["outbox_events"].fieldNames()


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def added_path(root: str, name: str) -> str:
    """Where a run stores the rows it adds to table ``name``."""
    return os.path.join(root, f"{name}-added.parquet")


#: Tables whose rows change; a stream stores such a row again, under a later batch number.
CHANGING_KEYS = {"products": ["sku"], "import_jobs": ["id"], "outbox_events": ["id"]}


def changes_path(root: str, name: str) -> str:
    """Where a stream stores the rows of table ``name`` it adds or changes, by ``batch``."""
    return os.path.join(root, name)


def latest_rows(changes: DataFrame, key: list[str]) -> DataFrame:
    """Each key's row of its last ``batch``."""
    others = [c for c in changes.columns if c not in (*key, "batch")]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*others), "batch").alias("_row"))
    return latest.select(*key, "_row.*").select([c for c in changes.columns if c != "batch"])


def write_rows(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet.  Hashes and ids fill most tables; Zstandard shrinks their hex digits, Spark's default does not."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def _read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table(spark: SparkSession, root: str | Sequence[str], name: str) -> DataFrame:
    """Read table ``name`` with its schema.

    ``root`` is a folder of tables, or such a folder followed by the output
    folders of the batch jobs and streams run since, oldest first.  The newest
    whole copy of the table counts, together with what later runs added or changed.
    """
    first, *runs = [root] if isinstance(root, str) else root
    schema, later = SCHEMAS[name], []
    by_batch = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    for folder in reversed(runs):
        later.append((_read_if_there(spark, added_path(folder, name), schema),
                      _read_if_there(spark, changes_path(folder, name), by_batch)))
        table = _read_if_there(spark, table_path(folder, name), schema)
        if table is not None:
            break
    else:
        table = spark.read.schema(schema).parquet(table_path(first, name))
    for added, changes in reversed(later):
        if added is not None:
            table = table.unionByName(added)
        if changes is not None and name in CHANGING_KEYS:
            changes = latest_rows(changes, CHANGING_KEYS[name])
            table = table.join(changes.select(CHANGING_KEYS[name]), CHANGING_KEYS[name], "left_anti").select(schema.names)
        if changes is not None:
            table = table.unionByName(changes.select(schema.names))
    return table


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df`` to the stored schema of table ``name``."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
