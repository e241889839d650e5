"""Stored order reads: filters, counts, summaries, pages, lookups, details, totals.

Line counts and totals are partial aggregates over ``order_lines`` grouped by
``order_id`` (map-side combined before the shuffle), then left-joined to the
order headers, so a busy order never concentrates rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.labels import minute_label, money_label
from shopflow.functions.text import is_uuid, jtrim
from shopflow.operators.catalog import live, top_page
from shopflow.sources.tables import ORDER_COLUMNS

DEFAULT_ORDER_PAGE = 20
ORDER_STATUSES = ("CONFIRMED", "REJECTED")
LINE_STRUCT = "array<struct<id:bigint,product_sku:string,quantity:int,unit_price:decimal(12,2)>>"


def status_param(status: str | None) -> str | None:
    """Trimmed, upper-cased status; None (no filter) when blank or unknown."""
    wanted = (status or "").strip("".join(map(chr, range(0x21)))).upper()
    return wanted if wanted in ORDER_STATUSES else None


def order_filter(orders: DataFrame, status: str | None) -> DataFrame:
    wanted = status_param(status)
    return orders if wanted is None else orders.filter(F.col("status") == wanted)


def order_count(orders: DataFrame, status: str | None) -> DataFrame:
    return order_filter(orders, status).agg(F.count(F.lit(1)).alias("total"))


def line_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))


def order_summaries(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order header plus ``item_count`` (lines, not units; 0 for none)."""
    counts = line_counts(lines).withColumnRenamed("order_id", "id")
    return (orders.join(counts, "id", "left")
            .select(*ORDER_COLUMNS, F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count")))


def order_page_order() -> list:
    return [F.col("created_at").desc(), F.col("id").asc()]


def order_page(summaries: DataFrame, page: int = 0, size: int = DEFAULT_ORDER_PAGE) -> DataFrame:
    """Newest first, ties by id; a bounded top-k, never a full sort."""
    paged = top_page(summaries, order_page_order(), page, size)
    return paged.select("position", *ORDER_COLUMNS, "item_count")


def order_summary_page(orders: DataFrame, lines: DataFrame, page: int = 0,
                       size: int = DEFAULT_ORDER_PAGE) -> DataFrame:
    """One page of order summaries, counting lines only for the page's orders.

    The page is picked from the headers (the line count does not affect the
    order), then lines are filtered by a broadcast of at most
    ``(page + 1) * size`` ids before they are counted.
    """
    headers = top_page(orders, order_page_order(), page, size)
    ids = F.broadcast(headers.select(F.col("id").alias("order_id")))
    counts = line_counts(lines.join(ids, "order_id", "left_semi")).withColumnRenamed("order_id", "id")
    return (headers.join(counts, "id", "left")
            .select("position", *ORDER_COLUMNS,
                    F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count")))


def order_rows(page_rows: DataFrame) -> DataFrame:
    """Display labels for a page of summaries."""
    return page_rows.select(
        "position", "id", "status",
        money_label(F.col("total_amount")).alias("total_label"),
        minute_label(F.col("created_at")).alias("created_label"),
        "item_count")


def nested_lines(lines: DataFrame) -> DataFrame:
    """``order_id`` with its lines as an array sorted by line id."""
    return lines.groupBy("order_id").agg(F.sort_array(F.collect_list(
        F.struct("id", "product_sku", "quantity", "unit_price"))).alias("lines"))


def nested_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Order headers with their lines; an order without lines has ``[]``."""
    grouped = nested_lines(lines).withColumnRenamed("order_id", "id")
    return (orders.join(grouped, "id", "left")
            .withColumn("lines", F.coalesce(F.col("lines"), F.array().cast(LINE_STRUCT))))


def _found_columns(found: F.Column) -> list:
    return [found.alias("found"), *[F.col(c) for c in ORDER_COLUMNS], F.col("lines")]


def order_lookup(requests: DataFrame, orders: DataFrame, lines: DataFrame,
                 requested: str = "requested_id") -> DataFrame:
    """Orders with lines by id text; malformed and unknown ids are not found."""
    wanted = requests.select(F.col(requested).alias("requested_id")).withColumn(
        "_id", F.when(is_uuid(F.col("requested_id")), F.lower(F.col("requested_id"))))
    full = nested_orders(orders, lines).withColumn("_id", F.col("id"))
    joined = wanted.join(full, "_id", "left")
    return joined.select("requested_id", *_found_columns(F.col("id").isNotNull()))


def order_lookup_by_key(requests: DataFrame, orders: DataFrame, lines: DataFrame,
                        requested: str = "requested_key") -> DataFrame:
    """The order, if any, that each idempotency key produced (exact match)."""
    wanted = requests.select(F.col(requested).alias("requested_key"))
    full = nested_orders(orders, lines).withColumn("requested_key", F.col("idempotency_key"))
    joined = wanted.join(full, "requested_key", "left")
    return joined.select("requested_key", *_found_columns(F.col("id").isNotNull()))


def line_subtotal(price: F.Column, quantity: F.Column) -> F.Column:
    return (price * quantity).try_cast("decimal(12,2)")


def order_detail(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each stored line with its frozen price, subtotal and current product name."""
    names = live(products).select(F.col("sku").alias("product_sku"), F.col("name").alias("_name"))
    heads = orders.select(F.col("id").alias("order_id"), F.col("status").alias("order_status"))
    return (lines.join(heads, "order_id")
            .join(names, "product_sku", "left")
            .select("order_id", F.col("id").alias("line_id"), "order_status", "product_sku",
                    F.coalesce(F.col("_name"), F.col("product_sku")).alias("product_name"),
                    "quantity", "unit_price",
                    line_subtotal(F.col("unit_price"), F.col("quantity")).alias("subtotal")))


def order_report(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Display text per order line, plus one row for each order without lines."""
    detail = order_detail(orders, lines, products)
    heads = order_summaries(orders, lines).select(
        F.col("id").alias("order_id"), "status",
        money_label(F.col("total_amount")).alias("total_label"),
        minute_label(F.col("created_at")).alias("created_label"), "item_count")
    return (heads.join(detail.drop("order_status"), "order_id", "left")
            .select("order_id", "line_id", "status", "total_label", "created_label", "item_count",
                    "product_name", "quantity",
                    money_label(F.col("unit_price")).alias("unit_price_label"),
                    money_label(F.col("subtotal")).alias("subtotal_label")))


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Recompute totals from lines and flag empty, bad-quantity and mismatched orders."""
    sums = lines.groupBy("order_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).alias("_sum"),
        F.max(F.col("quantity") <= 0).alias("_bad"),
        F.count(F.lit(1)).alias("_lines")).withColumnRenamed("order_id", "id")
    joined = orders.join(sums, "id", "left")
    computed = F.coalesce(F.col("_sum"), F.lit(0)).try_cast("decimal(12,2)")
    empty = F.col("_lines").isNull()
    bad = F.coalesce(F.col("_bad"), F.lit(False))
    mismatch = F.coalesce(computed != F.col("total_amount"), F.lit(True))
    return joined.select(
        "id", "total_amount", computed.alias("computed_total"), empty.alias("empty_order"),
        bad.alias("bad_quantity"), mismatch.alias("total_mismatch"),
        (~empty & ~bad & ~mismatch).alias("ok"))


def requested_ids_from_snapshots(keys: DataFrame) -> DataFrame:
    """Distinct ``orderId`` strings named by key snapshots that are JSON objects."""
    from shopflow.functions.json import json_string_field
    ids = keys.select(json_string_field(F.col("response_snapshot"), "orderId").alias("requested_id"))
    return ids.dropna().distinct()


def requested_keys_from_purchases(purchases: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty idempotency keys of purchase requests."""
    keys = purchases.select(jtrim(F.col("idempotency_key")).alias("requested_key"))
    return keys.filter(F.col("requested_key").isNotNull() & (F.col("requested_key") != "")).distinct()


def product_sales(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per product SKU from CONFIRMED stored orders.

    Lines are aggregated per SKU (partial aggregates, so a best-selling SKU
    is combined map-side), then given the current live product name, or the
    SKU itself for a gone product.
    """
    confirmed = orders.filter(F.col("status") == "CONFIRMED").select(F.col("id").alias("order_id"))
    sold = (lines.join(confirmed, "order_id", "left_semi").groupBy("product_sku").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("unit_price") * F.col("quantity")).cast("decimal(18,2)").alias("revenue")))
    names = live(products).select(F.col("sku").alias("product_sku"), F.col("name").alias("_name"))
    return sold.join(names, "product_sku", "left").select(
        "product_sku", F.coalesce(F.col("_name"), F.col("product_sku")).alias("product_name"),
        "orders", "units", "revenue")
