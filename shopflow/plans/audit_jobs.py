"""Audit jobs over the stored shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import audit
from shopflow.plans.common import tables


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose parent row is missing."""
    return audit.foreign_key_audit(*tables(spark, root, "order_lines", "shop_orders", "products",
                                           "idem_keys", "import_errors", "import_jobs"))


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts of every stored rule."""
    return audit.constraint_audit(*tables(spark, root, "products", "shop_orders", "order_lines",
                                          "idem_keys", "import_jobs", "import_errors", "outbox_events"))


# Reference SQL (DuckDB dialect) for the foreign key audit.
FOREIGN_KEY_AUDIT_SQL = """
SELECT 'line_order' AS relation, CAST(id AS VARCHAR) AS child_id, order_id AS missing_value
FROM order_lines WHERE order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL
SELECT 'line_product', CAST(id AS VARCHAR), product_sku
FROM order_lines WHERE product_sku NOT IN (SELECT sku FROM products)
UNION ALL
SELECT 'order_key', id, idempotency_key
FROM shop_orders WHERE idempotency_key NOT IN (SELECT key FROM idem_keys)
UNION ALL
SELECT 'error_job', CAST(id AS VARCHAR), import_job_id
FROM import_errors WHERE import_job_id NOT IN (SELECT id FROM import_jobs)
"""
