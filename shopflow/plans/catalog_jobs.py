"""Catalog jobs: search screens, lookups, reports, JSON export and changes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import catalog as cat
from shopflow.operators.catalog_changes import apply_catalog_changes, version_history
from shopflow.operators import validation as val
from shopflow.plans.common import output_dir, store, tables


def product_search(spark: SparkSession, root: str, text: str | None = " de_k ",
                   category: str | None = " home & office ") -> DataFrame:
    """Live products whose name or description contains ``text``, in a category."""
    (products,) = tables(spark, root, "products")
    return cat.product_search(products, text, category)


def product_search_count(spark: SparkSession, root: str, text: str | None = " de_k ",
                         category: str | None = " home & office ") -> DataFrame:
    """Number of search matches before paging."""
    (products,) = tables(spark, root, "products")
    return cat.product_search_count(products, text, category)


def product_page(spark: SparkSession, root: str, text: str | None = "lamp",
                 category: str | None = None, page: int = 2, size: int = 12) -> DataFrame:
    """One page of search results as product cards."""
    (products,) = tables(spark, root, "products")
    return cat.product_page(cat.product_search(products, text, category), page, size)


def page_summary(spark: SparkSession, root: str, text: str | None = "lamp",
                 category: str | None = None, page: int = 2, size: int = 12) -> DataFrame:
    """The paging bar of a product search."""
    (products,) = tables(spark, root, "products")
    return cat.page_summary(cat.product_search(products, text, category), page, size)


def product_dashboard(spark: SparkSession, root: str, text: str | None = "MUG",
                      category: str | None = "kitchen", page: int = 0, size: int = 12) -> DataFrame:
    """Catalog dashboard: one page of cards, each with the paging bar."""
    (products,) = tables(spark, root, "products")
    return cat.product_dashboard(products, text, category, page, size)


def product_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Live products for every SKU that purchase requests asked for."""
    products, purchases = tables(spark, root, "products", "purchases")
    requested = purchases.select(F.col("sku").alias("requested_sku")).dropna().distinct()
    return cat.product_lookup(requested, products)


def product_report(spark: SparkSession, root: str) -> DataFrame:
    """Display and edit-form text of the live catalog."""
    (products,) = tables(spark, root, "products")
    return cat.product_report(products)


def product_detail_view(spark: SparkSession, root: str) -> DataFrame:
    """Detail pages for every SKU that stored order lines refer to."""
    products, lines = tables(spark, root, "products", "order_lines")
    requested = lines.select(F.col("product_sku").alias("requested_sku")).distinct()
    return cat.product_detail_view(requested, products)


def catalog_json_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON document per live product to a text folder."""
    (products,) = tables(spark, root, "products")
    out = output_dir(spark, "catalog-json", out_dir)
    docs = store(spark, cat.catalog_json_export(products), out, "export_index")
    docs.select("document").write.mode("overwrite").text(os.path.join(out, "documents"))
    return docs


def product_create_validate(spark: SparkSession, root: str) -> DataFrame:
    """Field errors of every create form."""
    (changes,) = tables(spark, root, "product_changes")
    return val.product_create_validate(changes).drop("ts")


def product_edit_validate(spark: SparkSession, root: str) -> DataFrame:
    """Field and row errors of every edit form."""
    (changes,) = tables(spark, root, "product_changes")
    return val.product_edit_validate(changes).drop("ts")


def _apply_changes(spark: SparkSession, root: str, job: str, actions: tuple[str, ...],
                   out_dir: str | None):
    products, changes = tables(spark, root, "products", "product_changes")
    out = output_dir(spark, job, out_dir)
    result = apply_catalog_changes(products, changes, actions,
                                   materialize=lambda df, name: store(spark, df, out, name))
    outcomes = store(spark, result.outcomes, out, "outcomes")
    store(spark, result.products, out, "products")
    return outcomes


def product_create(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Insert products from create requests at version 0; writes the catalog."""
    outcomes = _apply_changes(spark, root, "product-create", ("create",), out_dir)
    return outcomes.select("seq", "sku", "outcome", "version_after", "product_id")


def product_edit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply edits with optimistic versions; writes the catalog."""
    outcomes = _apply_changes(spark, root, "product-edit", ("edit",), out_dir)
    return outcomes.select("seq", "sku", "outcome", "version_after")


def product_soft_delete(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Soft-delete products named by delete requests; writes the catalog."""
    outcomes = _apply_changes(spark, root, "product-delete", ("delete",), out_dir)
    return outcomes.select("seq", "sku", "outcome", "version_after")


def catalog_change_apply(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply every create, edit and delete request in arrival order; writes the catalog."""
    outcomes = _apply_changes(spark, root, "catalog-changes", ("create", "edit", "delete"), out_dir)
    return outcomes.select("seq", "action", "sku", "outcome", "version_after")


def product_version_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every state each product has had, from the stored one through all change requests."""
    products, changes = tables(spark, root, "products", "product_changes")
    out = output_dir(spark, "version-history", out_dir)
    result = apply_catalog_changes(products, changes, materialize=lambda df, name: store(spark, df, out, name))
    return version_history(products, result.decided)


# Reference SQL (DuckDB dialect) for the search jobs with default parameters:
# text ' de_k ' (a pattern: '_' matches one character), category 'Home & Office'.
PRODUCT_SEARCH_SQL = """
SELECT * FROM products
WHERE deleted_at IS NULL AND category = 'HOME_AND_OFFICE'
  AND (name ILIKE '%de_k%' OR coalesce(description ILIKE '%de_k%', false))
"""

PRODUCT_SEARCH_COUNT_SQL = "SELECT count(*) AS total FROM (" + PRODUCT_SEARCH_SQL + ")"


def _label_case(column: str) -> str:
    """SQL CASE mapping stored category codes to their display labels."""
    from shopflow.functions.category import CATEGORY_LABELS, code_of
    whens = " ".join(f"WHEN '{code_of(label)}' THEN '{label}'" for label in CATEGORY_LABELS)
    return f"CASE {column} {whens} END"


# Reference SQL (DuckDB dialect) for the paging jobs with default parameters:
# text 'lamp', no category, page 2 of 12 rows.
PRODUCT_PAGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY name, id) - 24 AS INTEGER) AS position, id, sku, name,
       {_label_case("category")} AS category_label, '$' || CAST(price AS VARCHAR) AS price_label, stock
FROM products
WHERE deleted_at IS NULL AND (name ILIKE '%lamp%' OR coalesce(description ILIKE '%lamp%', false))
ORDER BY name, id LIMIT 12 OFFSET 24
"""

PAGE_SUMMARY_SQL = """
WITH m AS (SELECT count(*) AS total FROM products
           WHERE deleted_at IS NULL AND (name ILIKE '%lamp%' OR coalesce(description ILIKE '%lamp%', false)))
SELECT total, CAST(greatest(ceil(total / 12.0), 1) AS INTEGER) AS total_pages, 3 AS current_page,
       true AS has_previous, 1 AS previous_page, 36 < total AS has_next,
       CASE WHEN 36 < total THEN 3 ELSE 2 END AS next_page
FROM m
"""

PRODUCT_REPORT_SQL = f"""
SELECT sku, name, description, {_label_case("category")} AS category_label,
       '$' || CAST(price AS VARCHAR) AS price_label, stock > 0 AS in_stock,
       regexp_replace(regexp_replace(CAST(weight_kg AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')
         || ' kg' AS weight_label,
       CAST(price AS VARCHAR) AS form_price, CAST(stock AS VARCHAR) AS form_stock,
       regexp_replace(regexp_replace(CAST(weight_kg AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')
         AS form_weight,
       CAST(version AS VARCHAR) AS form_version
FROM products WHERE deleted_at IS NULL
"""

PRODUCT_LOOKUP_SQL = """
WITH wanted AS (SELECT DISTINCT sku AS requested_sku FROM purchases WHERE sku IS NOT NULL)
SELECT w.requested_sku, p.id IS NOT NULL AS found, p.id, p.sku, p.name, p.category, p.price, p.stock,
       p.weight_kg, p.version
FROM wanted w
LEFT JOIN products p
  ON p.deleted_at IS NULL
 AND p.sku = trim(w.requested_sku, chr(0) || chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6)
      || chr(7) || chr(8) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(14) || chr(15)
      || chr(16) || chr(17) || chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23) || chr(24)
      || chr(25) || chr(26) || chr(27) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32))
 AND regexp_full_match(p.sku, '[A-Za-z0-9][A-Za-z0-9-]{2,63}')
"""

# Reference SQL (DuckDB dialect) for detail pages of the SKUs order lines name.
PRODUCT_DETAIL_VIEW_SQL = f"""
WITH w AS (SELECT DISTINCT product_sku AS requested_sku FROM order_lines),
rep AS ({PRODUCT_REPORT_SQL})
SELECT w.requested_sku, rep.sku IS NOT NULL AS found, rep.name, rep.description, rep.category_label,
       rep.price_label, rep.in_stock, rep.weight_label
FROM w LEFT JOIN rep
  ON rep.sku = trim(w.requested_sku, {" || ".join(f"chr({i})" for i in range(33))})
 AND regexp_full_match(rep.sku, '[A-Za-z0-9][A-Za-z0-9-]{{2,63}}')
"""
