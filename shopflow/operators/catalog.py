"""Catalog reads: search, count, paging, lookup, display text and JSON exchange.

Search is a filter over the live catalog; ``deleted_at IS NULL`` and the
category equality reach the Parquet scan as pushed filters, and the text
match runs as a vectorised ``ilike`` on the remaining rows.  Pages are top-k
selections (``TakeOrderedAndProject``): each task keeps only its best
``(page + 1) * size`` rows, so no full sort or shuffle of the catalog occurs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.json import parse_json_text
from shopflow.functions.category import code_for_label_param, is_code, label_for_code
from shopflow.functions.labels import money_label, plain_money, plain_weight, weight_label
from shopflow.functions.text import is_sku, jtrim

DEFAULT_PRODUCT_PAGE = 12
MAX_PAGE_SIZE = 100
_PARAM_TRIM = "".join(map(chr, range(0x21)))


def live(products: DataFrame) -> DataFrame:
    return products.filter(F.col("deleted_at").isNull())


def like_pattern(text: str) -> str:
    """Turn search text into a 'contains' pattern for ``ilike``.

    ``%`` and ``_`` stay wildcards and a backslash makes the next character
    literal.  A backslash before an ordinary character is dropped, and a
    trailing one matches itself.
    """
    out = []
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            if i + 1 < len(text):
                nxt = text[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def product_search(products: DataFrame, text: str | None = None,
                   category: str | None = None) -> DataFrame:
    """Live products whose name or description contains ``text`` (any case).

    Blank text and an unknown category label each mean no filter.
    """
    result = live(products)
    code = code_for_label_param(category)
    if code is not None:
        result = result.filter(F.col("category") == code)
    needle = (text or "").strip(_PARAM_TRIM)
    if needle:
        pattern = like_pattern(needle)
        result = result.filter(F.col("name").ilike(pattern)
                               | F.coalesce(F.col("description").ilike(pattern), F.lit(False)))
    return result


def product_search_count(products: DataFrame, text: str | None = None,
                         category: str | None = None) -> DataFrame:
    """One row, ``total``: the matches before paging (0 when none)."""
    return product_search(products, text, category).agg(F.count(F.lit(1)).alias("total"))


def check_page(page: int, size: int) -> tuple[int, int]:
    if not 1 <= size <= MAX_PAGE_SIZE:
        raise ValueError(f"page size must be 1 to {MAX_PAGE_SIZE}, got {size}")
    return max(page, 0), size


def top_page(rows: DataFrame, order: list, page: int, size: int) -> DataFrame:
    """Rows at sort positions ``page*size .. page*size+size-1`` with ``position``.

    Earlier pages are skipped while sorting; only the page itself is numbered.
    """
    page, size = check_page(page, size)
    paged = rows.orderBy(*order).offset(page * size).limit(size)
    return paged.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def product_page(matches: DataFrame, page: int = 0, size: int = DEFAULT_PRODUCT_PAGE) -> DataFrame:
    """One page of matches in code-point name order, ties by id, as product cards."""
    paged = top_page(matches, [F.col("name"), F.col("id")], page, size)
    return paged.select(
        "position", "id", "sku", "name",
        label_for_code(F.col("category")).alias("category_label"),
        money_label(F.col("price")).alias("price_label"),
        "stock")


class PageBar(NamedTuple):
    total: int
    total_pages: int
    current_page: int
    has_previous: bool
    previous_page: int
    has_next: bool
    next_page: int


def page_bar(total: int, page: int, size: int) -> PageBar:
    """Paging arithmetic for ``total`` rows: pages, neighbours and flags."""
    page, size = check_page(page, size)
    has_previous = page > 0
    has_next = (page + 1) * size < total
    return PageBar(
        total=total,
        total_pages=max(1, -(-total // size)),
        current_page=page + 1,
        has_previous=has_previous,
        previous_page=page - 1 if has_previous else 0,
        has_next=has_next,
        next_page=page + 1 if has_next else page,
    )


def page_summary(matches: DataFrame, page: int, size: int) -> DataFrame:
    """The paging bar for ``matches``, computed by one distributed count."""
    page, size = check_page(page, size)
    total = F.count(F.lit(1))
    has_previous = F.lit(page > 0)
    has_next = F.lit((page + 1) * size) < total
    return matches.agg(
        total.alias("total"),
        F.greatest(F.ceil(total / F.lit(size)), F.lit(1)).cast("int").alias("total_pages"),
        F.lit(page + 1).alias("current_page"),
        has_previous.alias("has_previous"),
        F.lit(page - 1 if page > 0 else 0).alias("previous_page"),
        has_next.alias("has_next"),
        F.when(has_next, F.lit(page + 1)).otherwise(F.lit(page)).alias("next_page"),
    )


def with_page_bar(rows: DataFrame, bar: PageBar) -> DataFrame:
    """Attach the paging bar columns to every row of a page."""
    return rows.select(
        "*",
        F.lit(bar.total).cast("bigint").alias("total"),
        F.lit(bar.total_pages).alias("total_pages"),
        F.lit(bar.current_page).alias("current_page"),
        F.lit(bar.has_previous).alias("has_previous"),
        F.lit(bar.has_next).alias("has_next"),
    )


def product_dashboard(products: DataFrame, text: str | None, category: str | None,
                      page: int = 0, size: int = DEFAULT_PRODUCT_PAGE) -> DataFrame:
    """Search, count, one page of product cards and the paging bar together."""
    matches = product_search(products, text, category)
    total = product_search_count(products, text, category).first()["total"]
    return with_page_bar(product_page(matches, page, size), page_bar(total, page, size))


LOOKUP_COLUMNS = ["id", "sku", "name", "category", "price", "stock", "weight_kg", "version"]


def product_lookup(requests: DataFrame, products: DataFrame,
                   requested: str = "requested_sku") -> DataFrame:
    """Resolve requested SKUs (trimmed, SKU rule, exact case) to live products."""
    wanted = requests.select(F.col(requested).alias("requested_sku")).withColumn(
        "_sku", F.when(is_sku(jtrim(F.col("requested_sku"))), jtrim(F.col("requested_sku"))))
    found = live(products).select(F.col("sku").alias("_sku"), *LOOKUP_COLUMNS)
    joined = wanted.join(found, "_sku", "left")
    return joined.select(
        "requested_sku", F.col("id").isNotNull().alias("found"), *LOOKUP_COLUMNS)


def product_report(products: DataFrame) -> DataFrame:
    """Display and edit-form text for every live product."""
    return live(products).select(
        "sku", "name", "description",
        label_for_code(F.col("category")).alias("category_label"),
        money_label(F.col("price")).alias("price_label"),
        (F.col("stock") > 0).alias("in_stock"),
        weight_label(F.col("weight_kg")).alias("weight_label"),
        plain_money(F.col("price")).alias("form_price"),
        F.col("stock").cast("string").alias("form_stock"),
        plain_weight(F.col("weight_kg")).alias("form_weight"),
        F.col("version").cast("string").alias("form_version"),
    )


DETAIL_COLUMNS = ["name", "description", "category_label", "price_label", "in_stock", "weight_label"]


def product_detail_view(requests: DataFrame, products: DataFrame,
                        requested: str = "requested_sku") -> DataFrame:
    """Detail pages for requested SKUs: found flag plus product_report text."""
    wanted = requests.select(F.col(requested).alias("requested_sku")).withColumn(
        "_sku", F.when(is_sku(jtrim(F.col("requested_sku"))), jtrim(F.col("requested_sku"))))
    report = product_report(products).select(F.col("sku").alias("_sku"), *DETAIL_COLUMNS,
                                             F.lit(True).alias("_hit"))
    joined = wanted.join(report, "_sku", "left")
    return joined.select("requested_sku", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
                         *DETAIL_COLUMNS)


def product_document(products: DataFrame) -> DataFrame:
    """Each product as one flat JSON document (``sku``, ``document``)."""
    doc = F.to_json(F.struct(
        F.col("sku"), F.col("name"), F.coalesce(F.col("description"), F.lit("")).alias("description"),
        F.col("category"), F.col("price"), F.col("stock"), F.col("version"),
        F.col("weight_kg").alias("weightKg")))
    return products.select("sku", doc.alias("document"))


def catalog_json_export(products: DataFrame) -> DataFrame:
    """One JSON document per live product."""
    return product_document(live(products))


_STRING_FIELDS = ["sku", "name", "description", "category"]


def _kind(parsed, field):
    return F.schema_of_variant(F.try_variant_get(parsed, f"$.{field}", "variant"))


class LoadedCatalog(NamedTuple):
    rows: DataFrame
    products: DataFrame
    rejected: DataFrame


def catalog_json_load(documents: DataFrame) -> LoadedCatalog:
    """Parse, type-check and revalidate product documents.

    ``corrupt``: not a JSON object whose eight fields have their types
    (strings; numeric price and weightKg; integer stock and version).
    ``invalid``: well-typed but not a product (SKU rule, blank name, unknown
    category code, price not above 0, negative stock or weight).
    Otherwise ``ok`` with typed, trimmed, rounded values.
    """
    # Parse each document once; every check below reads the parsed value.
    documents = documents.select("document", parse_json_text(F.col("document")).alias("_v"))
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    strings_ok = [_kind(v, f) == "STRING" for f in _STRING_FIELDS]
    numeric = [(_kind(v, f).startswith("DECIMAL") | _kind(v, f).isin("BIGINT", "DOUBLE"))
               for f in ("price", "weightKg")]
    integral = [(_kind(v, f) == "BIGINT") for f in ("stock", "version")]
    well_typed = is_object
    for check in strings_ok + numeric + integral:
        well_typed = well_typed & F.coalesce(check, F.lit(False))

    sku = jtrim(F.try_variant_get(v, "$.sku", "string"))
    name = jtrim(F.try_variant_get(v, "$.name", "string"))
    description = jtrim(F.try_variant_get(v, "$.description", "string"))
    category = F.try_variant_get(v, "$.category", "string")
    price = F.try_variant_get(v, "$.price", "decimal(38,2)")
    weight_exact = F.try_variant_get(v, "$.weightKg", "decimal(38,10)")
    weight = F.try_variant_get(v, "$.weightKg", "decimal(38,3)")
    stock_long = F.try_variant_get(v, "$.stock", "bigint")
    version = F.try_variant_get(v, "$.version", "bigint")
    stock = F.when(stock_long.between(-2_147_483_648, 2_147_483_647), stock_long.cast("int"))

    valid = (is_sku(sku) & (F.length(name) > 0) & is_code(category)
             & F.coalesce(price > 0, F.lit(False)) & price.try_cast("decimal(12,2)").isNotNull()
             & F.coalesce(stock >= 0, F.lit(False))
             & F.coalesce(weight_exact >= 0, F.lit(False)) & weight.try_cast("decimal(9,3)").isNotNull())
    status = (F.when(~well_typed | stock.isNull() | version.isNull(), F.lit("corrupt"))
              .when(~valid, F.lit("invalid")).otherwise(F.lit("ok")))
    checked = documents.select("document", status.alias("status"), sku.alias("_sku"), name.alias("_name"),
                               description.alias("_description"), category.alias("_category"),
                               price.alias("_price"), stock.alias("_stock"), weight.alias("_weight"),
                               version.alias("_version"))
    ok = F.col("status") == "ok"
    rows = checked.select(
        "document", "status",
        F.when(ok, F.col("_sku")).alias("sku"),
        F.when(ok, F.col("_name")).alias("name"),
        F.when(ok, F.col("_description")).alias("description"),
        F.when(ok, F.col("_category")).alias("category"),
        F.when(ok, F.col("_price").cast("decimal(12,2)")).alias("price"),
        F.when(ok, F.col("_stock")).alias("stock"),
        F.when(ok, F.col("_weight").cast("decimal(9,3)")).alias("weight_kg"),
        F.when(ok, F.col("_version")).alias("version"),
    )
    return LoadedCatalog(rows=rows, products=rows.filter(ok).drop("status"),
                         rejected=rows.filter(~ok).select("document", "status"))
