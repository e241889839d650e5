"""Integrity audits of the stored shop tables.

Parquet enforces no keys or checks, so these jobs find what a database
would have refused: orphaned child rows and rows that break a not-null,
check, length, enum or unique rule.  Row rules are counted in one
aggregate per table (one scan); unique rules are partial aggregates per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.category import CATEGORY_CODES


def _orphans(child: DataFrame, child_key: str, id_col: str, parent: DataFrame, parent_key: str,
             relation: str) -> DataFrame:
    parents = parent.select(F.col(parent_key).alias(child_key)).distinct()
    return child.join(parents, child_key, "left_anti").select(
        F.lit(relation).alias("relation"), F.col(id_col).cast("string").alias("child_id"),
        F.col(child_key).cast("string").alias("missing_value"))


def foreign_key_audit(lines: DataFrame, orders: DataFrame, products: DataFrame, keys: DataFrame,
                      errors: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per child row and relation whose parent is missing (exact match)."""
    return reduce(DataFrame.unionByName, [
        _orphans(lines.withColumnRenamed("id", "_lid"), "order_id", "_lid", orders, "id", "line_order"),
        _orphans(lines, "product_sku", "id", products, "sku", "line_product"),
        _orphans(orders, "idempotency_key", "id", keys, "key", "order_key"),
        _orphans(errors, "import_job_id", "id", jobs, "id", "error_job"),
    ])


def _row_rules(df: DataFrame, table: str, rules: dict[str, F.Column]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    return counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("violations"))
        for name in rules])))


def _unique_rule(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """Rows beyond the first of each key; as in SQL, a key with a null repeats nothing."""
    dupes = df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return dupes.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("unique(" + ",".join(cols) + ")").alias("rule"), "violations")


def _not_null(cols: list[str]) -> dict[str, F.Column]:
    return {f"not_null({c})": F.col(c).isNull() for c in cols}


def constraint_audit(products: DataFrame, orders: DataFrame, lines: DataFrame, keys: DataFrame,
                     jobs: DataFrame, errors: DataFrame, outbox: DataFrame) -> DataFrame:
    """Violation count per table and rule (``table_name, rule, violations``)."""
    parts = [
        _row_rules(products, "products", {
            **_not_null(["id", "sku", "name", "category", "price", "stock", "weight_kg", "version",
                         "created_at", "updated_at"]),
            "length(sku)<=64": F.length("sku") > 64,
            "length(name)<=255": F.length("name") > 255,
            "price>0": F.col("price") <= 0,
            "stock>=0": F.col("stock") < 0,
            "weight_kg>=0": F.col("weight_kg") < 0,
            "version>=0": F.col("version") < 0,
            "category in codes": ~F.col("category").isin(CATEGORY_CODES),
        }),
        _unique_rule(products, "products", ["id"]),
        _unique_rule(products, "products", ["sku"]),
        _row_rules(orders, "shop_orders", {
            **_not_null(["id", "status", "total_amount", "payment_token", "idempotency_key", "created_at"]),
            "total_amount>=0": F.col("total_amount") < 0,
            "length(idempotency_key)<=128": F.length("idempotency_key") > 128,
            "length(payment_token)<=255": F.length("payment_token") > 255,
            "status in (CONFIRMED,REJECTED)": ~F.col("status").isin("CONFIRMED", "REJECTED"),
        }),
        _unique_rule(orders, "shop_orders", ["id"]),
        _unique_rule(orders, "shop_orders", ["idempotency_key"]),
        _row_rules(lines, "order_lines", {
            **_not_null(["id", "order_id", "product_sku", "quantity", "unit_price"]),
            "length(product_sku)<=64": F.length("product_sku") > 64,
            "quantity>0": F.col("quantity") <= 0,
            "unit_price>=0": F.col("unit_price") < 0,
        }),
        _unique_rule(lines, "order_lines", ["id"]),
        _row_rules(keys, "idem_keys", {
            **_not_null(["key", "request_hash", "status", "created_at"]),
            "length(key)<=128": F.length("key") > 128,
            "status in (IN_PROGRESS,COMPLETED)": ~F.col("status").isin("IN_PROGRESS", "COMPLETED"),
        }),
        _unique_rule(keys, "idem_keys", ["key"]),
        _row_rules(jobs, "import_jobs", {
            **_not_null(["id", "file_reference", "original_filename", "status", "total_rows",
                         "accepted_rows", "rejected_rows", "created_at"]),
            "length(original_filename)<=255": F.length("original_filename") > 255,
            "status in (PENDING,PROCESSING,COMPLETED,FAILED)":
                ~F.col("status").isin("PENDING", "PROCESSING", "COMPLETED", "FAILED"),
            "total_rows>=0": F.col("total_rows") < 0,
            "accepted_rows>=0": F.col("accepted_rows") < 0,
            "rejected_rows>=0": F.col("rejected_rows") < 0,
        }),
        _unique_rule(jobs, "import_jobs", ["id"]),
        _row_rules(errors, "import_errors", {
            **_not_null(["id", "import_job_id", "row_number", "raw_line", "error_reason"]),
            "row_number>0": F.col("row_number") <= 0,
        }),
        _unique_rule(errors, "import_errors", ["id"]),
        _unique_rule(errors, "import_errors", ["import_job_id", "row_number"]),
        _row_rules(outbox, "outbox_events", {
            **_not_null(["id", "aggregate_type", "aggregate_id", "event_type", "topic", "payload",
                         "status", "retry_count", "created_at"]),
            "length(aggregate_type)<=64": F.length("aggregate_type") > 64,
            "length(aggregate_id)<=255": F.length("aggregate_id") > 255,
            "length(event_type)<=128": F.length("event_type") > 128,
            "length(topic)<=255": F.length("topic") > 255,
            "retry_count>=0": F.col("retry_count") < 0,
            "status in (PENDING,PUBLISHED,FAILED)": ~F.col("status").isin("PENDING", "PUBLISHED", "FAILED"),
        }),
        _unique_rule(outbox, "outbox_events", ["id"]),
    ]
    return reduce(DataFrame.unionByName, parts)
