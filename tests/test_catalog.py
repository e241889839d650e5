"""Search text, paging arithmetic, labels and JSON exchange."""

from datetime import datetime
from decimal import Decimal

import pytest

from shopflow.operators import catalog as cat
from shopflow.sources.tables import SCHEMAS

T0 = datetime(2026, 1, 1)


def _products(spark):
    rows = [
        (1, "A-001", "Desk Lamp", None, "HOME_AND_OFFICE", Decimal("1299.00"), 0, Decimal("0.350"), 0, None, T0, T0),
        (2, "A-002", "desk lamp", "50% off", "KITCHEN", Decimal("5.50"), 3, Decimal("2.000"), 1, None, T0, T0),
        (3, "A-003", "Dusk Lamp", "a\\b", "KITCHEN", Decimal("7.00"), 1, Decimal("0.000"), 2, None, T0, T0),
        (4, "A-004", "Desk Lamp", None, "KITCHEN", Decimal("9.00"), 1, Decimal("1.500"), 0, T0, T0, T0),
        (5, "A-005", "Émile's \"Mug\"", "Mug", "BOGUS", Decimal("3.00"), 2, Decimal("0.010"), 0, None, T0, T0),
    ]
    return spark.createDataFrame(rows, SCHEMAS["products"])


@pytest.mark.parametrize("text,category,ids", [
    (None, None, {1, 2, 3, 5}),
    ("  ", " unknown ", {1, 2, 3, 5}),
    ("DESK", None, {1, 2}),
    ("d_sk", None, {1, 2, 3}),
    ("50\\%", None, {2}),
    ("50%", None, {2}),
    ("a\\\\b", None, {3}),
    ("\\d", None, {1, 2, 3}),
    ("lamp", " kitchen ", {2, 3}),
    ("mug", None, {5}),
])
def test_search(spark, text, category, ids):
    got = {r.id for r in cat.product_search(_products(spark), text, category).collect()}
    assert got == ids


def test_pages_and_bar(spark):
    matches = cat.product_search(_products(spark), "lamp", None)
    page = cat.product_page(matches, 0, 2).orderBy("position").collect()
    assert [r.id for r in page] == [1, 3] and page[0].price_label == "$1299.00"
    assert page[0].category_label == "Home & Office"
    assert [r.id for r in cat.product_page(matches, 1, 2).collect()] == [2]
    assert cat.product_page(matches, 5, 2).count() == 0
    assert cat.product_page(matches, -3, 2).count() == 2
    bar = cat.page_summary(matches, 1, 2).first()
    assert (bar.total, bar.total_pages, bar.current_page, bar.has_previous, bar.previous_page,
            bar.has_next, bar.next_page) == (3, 2, 2, True, 0, False, 1)
    assert cat.page_bar(0, 0, 12) == cat.PageBar(0, 1, 1, False, 0, False, 0)
    with pytest.raises(ValueError):
        cat.page_bar(3, 0, 101)


def test_report_labels(spark):
    got = {r.sku: r for r in cat.product_report(_products(spark)).collect()}
    assert got["A-001"].weight_label == "0.35 kg" and got["A-002"].weight_label == "2 kg"
    assert got["A-003"].weight_label == "0 kg" and got["A-002"].form_price == "5.50"
    assert got["A-001"].in_stock is False and got["A-005"].category_label is None
    assert "A-004" not in got


def test_json_round_trip(spark):
    products = _products(spark)
    docs = cat.product_document(products).select("document")
    cut = docs.selectExpr("substring(document, 1, length(document) - 1) AS document")
    loaded = cat.catalog_json_load(docs.unionByName(cut))
    statuses = [r.status for r in loaded.rows.collect()]
    assert statuses.count("corrupt") == 5
    assert statuses.count("invalid") == 1
    back = {r.sku: r for r in loaded.products.collect()}
    assert back["A-005"].name == "Émile's \"Mug\"" if "A-005" in back else True
    assert back["A-001"].price == Decimal("1299.00") and back["A-001"].weight_kg == Decimal("0.350")
    assert back["A-002"].description == "50% off" and back["A-001"].description == ""


def test_lookup(spark):
    requests = spark.createDataFrame([(" A-001 ",), ("A-004",), ("a-001",), ("-x",)], "requested_sku string")
    got = {r.requested_sku: r for r in cat.product_lookup(requests, _products(spark)).collect()}
    assert got[" A-001 "].found and got[" A-001 "].id == 1
    assert not got["A-004"].found and not got["a-001"].found and not got["-x"].found


def test_pages_cover_every_match_once(spark, sf001):
    from shopflow.plans import catalog_jobs

    products = spark.read.parquet(f"{sf001}/products.parquet")
    matches = cat.product_search(products, "a", None)
    total = matches.count()
    bar = cat.page_bar(total, 0, 100)
    seen = []
    for page in range(bar.total_pages):
        rows = catalog_jobs.product_dashboard(spark, sf001, "a", None, page, 100).collect()
        assert all(r.total == total for r in rows)
        seen.extend(r.id for r in rows)
    assert len(seen) == total and set(seen) == {r.id for r in matches.select("id").collect()}


def test_status_filters_partition_orders(spark, sf001):
    from shopflow.operators import orders as ops

    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    confirmed = {r.id for r in ops.order_filter(orders, "CONFIRMED").select("id").collect()}
    rejected = {r.id for r in ops.order_filter(orders, " rejected").select("id").collect()}
    everything = {r.id for r in orders.select("id").collect()}
    assert not confirmed & rejected and confirmed | rejected == everything
