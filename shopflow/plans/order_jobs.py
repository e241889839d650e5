"""Order jobs: list screens, counts, lookups, detail lines, reports and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import catalog as cat
from shopflow.operators import orders as ops
from shopflow.plans.common import tables


def order_filter(spark: SparkSession, root: str, status: str | None = " confirmed ") -> DataFrame:
    """Stored orders in one status (blank or unknown status: all)."""
    (orders,) = tables(spark, root, "shop_orders")
    return ops.order_filter(orders, status)


def order_count(spark: SparkSession, root: str, status: str | None = "Rejected") -> DataFrame:
    """Number of stored orders, optionally in one status."""
    (orders,) = tables(spark, root, "shop_orders")
    return ops.order_count(orders, status)


def order_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Every order header with its number of lines."""
    orders, lines = tables(spark, root, "shop_orders", "order_lines")
    return ops.order_summaries(orders, lines)


def order_page(spark: SparkSession, root: str, status: str | None = None,
               page: int = 3, size: int = 20) -> DataFrame:
    """One page of order summaries, newest first."""
    orders, lines = tables(spark, root, "shop_orders", "order_lines")
    return ops.order_summary_page(ops.order_filter(orders, status), lines, page, size)


def order_dashboard(spark: SparkSession, root: str, status: str | None = " Confirmed ",
                    page: int = 0, size: int = 20) -> DataFrame:
    """Order list screen: filtered, paged, labelled rows with the paging bar."""
    orders, lines = tables(spark, root, "shop_orders", "order_lines")
    selected = ops.order_filter(orders, status)
    total = ops.order_count(orders, status).first()["total"]
    rows = ops.order_rows(ops.order_summary_page(selected, lines, page, size))
    return cat.with_page_bar(rows, cat.page_bar(total, page, size))


def order_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Orders with lines for every order id that stored key snapshots name."""
    orders, lines, keys = tables(spark, root, "shop_orders", "order_lines", "idem_keys")
    return ops.order_lookup(ops.requested_ids_from_snapshots(keys), orders, lines)


def order_lookup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The order of every idempotency key that purchase requests carry."""
    orders, lines, purchases = tables(spark, root, "shop_orders", "order_lines", "purchases")
    return ops.order_lookup_by_key(ops.requested_keys_from_purchases(purchases), orders, lines)


def order_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every stored line with its price, subtotal and product name."""
    orders, lines, products = tables(spark, root, "shop_orders", "order_lines", "products")
    return ops.order_detail(orders, lines, products)


def order_report(spark: SparkSession, root: str) -> DataFrame:
    """Display text for every order and line."""
    orders, lines, products = tables(spark, root, "shop_orders", "order_lines", "products")
    return ops.order_report(orders, lines, products)


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed totals with broken-order flags."""
    orders, lines = tables(spark, root, "shop_orders", "order_lines")
    return ops.order_totals(orders, lines)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return with their default parameters.
ORDER_COUNT_SQL = """
SELECT count(*) AS total FROM shop_orders WHERE status = 'REJECTED'
"""

ORDER_FILTER_SQL = """
SELECT id, status, total_amount, payment_token, idempotency_key, created_at
FROM shop_orders WHERE status = 'CONFIRMED'
"""

ORDER_SUMMARIES_SQL = """
SELECT o.id, o.status, o.total_amount, o.payment_token, o.idempotency_key, o.created_at,
       (SELECT count(*) FROM order_lines l WHERE l.order_id = o.id) AS item_count
FROM shop_orders o
"""

ORDER_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) - 60 AS INTEGER) AS position, *
FROM (""" + ORDER_SUMMARIES_SQL + """) s
ORDER BY created_at DESC, id LIMIT 20 OFFSET 60
"""

ORDER_TOTALS_SQL = """
WITH sums AS (
  SELECT order_id, sum(unit_price * quantity) AS s, bool_or(quantity <= 0) AS bad, count(*) AS n
  FROM order_lines GROUP BY order_id)
SELECT o.id, o.total_amount,
       CAST(coalesce(s.s, 0) AS DECIMAL(12,2)) AS computed_total,
       s.n IS NULL AS empty_order,
       coalesce(s.bad, false) AS bad_quantity,
       CAST(coalesce(s.s, 0) AS DECIMAL(12,2)) <> o.total_amount AS total_mismatch,
       s.n IS NOT NULL AND NOT coalesce(s.bad, false)
         AND CAST(coalesce(s.s, 0) AS DECIMAL(12,2)) = o.total_amount AS ok
FROM shop_orders o LEFT JOIN sums s ON s.order_id = o.id
"""

ORDER_DETAIL_SQL = """
SELECT l.order_id, l.id AS line_id, o.status AS order_status, l.product_sku,
       coalesce(p.name, l.product_sku) AS product_name, l.quantity, l.unit_price,
       CAST(l.unit_price * l.quantity AS DECIMAL(12,2)) AS subtotal
FROM order_lines l
JOIN shop_orders o ON o.id = l.order_id
LEFT JOIN products p ON p.sku = l.product_sku AND p.deleted_at IS NULL
"""


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units, orders and revenue per SKU from confirmed stored orders."""
    orders, lines, products = tables(spark, root, "shop_orders", "order_lines", "products")
    return ops.product_sales(orders, lines, products)


PRODUCT_SALES_SQL = """
SELECT l.product_sku, coalesce(max(p.name), l.product_sku) AS product_name,
       count(DISTINCT l.order_id) AS orders, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.unit_price * l.quantity) AS DECIMAL(18,2)) AS revenue
FROM order_lines l
JOIN shop_orders o ON o.id = l.order_id AND o.status = 'CONFIRMED'
LEFT JOIN products p ON p.sku = l.product_sku AND p.deleted_at IS NULL
GROUP BY l.product_sku
"""


# Reference SQL (DuckDB dialect) for the labelled order views.
ORDER_REPORT_SQL = """
WITH counts AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id)
SELECT o.id AS order_id, l.id AS line_id, o.status, '$' || CAST(o.total_amount AS VARCHAR) AS total_label,
       strftime(o.created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS created_label,
       coalesce(c.n, 0) AS item_count, coalesce(p.name, l.product_sku) AS product_name, l.quantity,
       '$' || CAST(l.unit_price AS VARCHAR) AS unit_price_label,
       '$' || CAST(CAST(l.unit_price * l.quantity AS DECIMAL(12,2)) AS VARCHAR) AS subtotal_label
FROM shop_orders o
LEFT JOIN counts c ON c.order_id = o.id
LEFT JOIN order_lines l ON l.order_id = o.id
LEFT JOIN products p ON p.sku = l.product_sku AND p.deleted_at IS NULL
"""

ORDER_DASHBOARD_SQL = """
WITH sel AS (SELECT * FROM shop_orders WHERE status = 'CONFIRMED'),
     tot AS (SELECT count(*) AS total FROM sel)
SELECT CAST(row_number() OVER (ORDER BY s.created_at DESC, s.id) AS INTEGER) AS position, s.id, s.status,
       '$' || CAST(s.total_amount AS VARCHAR) AS total_label,
       strftime(s.created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS created_label,
       (SELECT count(*) FROM order_lines l WHERE l.order_id = s.id) AS item_count,
       tot.total, CAST(greatest(ceil(tot.total / 20.0), 1) AS INTEGER) AS total_pages, 1 AS current_page,
       false AS has_previous, 20 < tot.total AS has_next
FROM sel s, tot
ORDER BY s.created_at DESC, s.id LIMIT 20
"""

_LINES_SQL = """
  SELECT order_id, list(struct_pack(id := id, product_sku := product_sku, quantity := quantity,
                                    unit_price := unit_price) ORDER BY id) AS lines
  FROM order_lines GROUP BY order_id
"""

_ORDER_SQL_COLUMNS = """o.id, o.status, o.total_amount, o.payment_token, o.idempotency_key, o.created_at,
       CASE WHEN o.id IS NOT NULL THEN coalesce(l.lines, []) END AS lines"""

# Reference SQL (DuckDB dialect) for the order of every purchase key.
ORDER_LOOKUP_BY_KEY_SQL = """
WITH k AS (SELECT DISTINCT trim(idempotency_key, """ + " || ".join(f"chr({i})" for i in range(33)) + """)
                  AS requested_key FROM purchases),
l AS (""" + _LINES_SQL + """)
SELECT k.requested_key, o.id IS NOT NULL AS found, """ + _ORDER_SQL_COLUMNS + """
FROM k LEFT JOIN shop_orders o ON o.idempotency_key = k.requested_key LEFT JOIN l ON l.order_id = o.id
WHERE k.requested_key <> ''
"""

# Reference SQL (DuckDB dialect) for the orders named by key snapshots.
ORDER_LOOKUP_SQL = """
WITH s AS (SELECT response_snapshot AS t,
                  CASE WHEN json_valid(response_snapshot) THEN json_type(response_snapshot) END AS kind
           FROM idem_keys),
r AS (SELECT DISTINCT json_extract_string(t, '$.orderId') AS requested_id FROM s
      WHERE kind = 'OBJECT' AND json_type(t, '$.orderId') = 'VARCHAR'),
l AS (""" + _LINES_SQL + """)
SELECT r.requested_id, o.id IS NOT NULL AS found, """ + _ORDER_SQL_COLUMNS + """
FROM r LEFT JOIN shop_orders o
  ON regexp_full_match(r.requested_id,
       '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
 AND o.id = lower(r.requested_id)
LEFT JOIN l ON l.order_id = o.id
"""
