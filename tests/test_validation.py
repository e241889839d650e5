"""Field rules on hand-built rows, including odd values.

The feed rows, forms, tokens and keys are made up for the tests.
"""

from decimal import Decimal

import pytest

from shopflow.operators.validation import (feed_validate, product_create_validate,
                                           product_edit_validate, purchase_validate)

FEED_COLS = ("seq bigint, import_job_id string, row_number int, name string, sku string, "
             "description string, category string, price string, stock string, weight_kg string")
GOOD = dict(name="Desk Lamp", sku="ELE-001", description=" warm ", category="Electronics",
            price="12.50", stock="3", weight_kg="0.350")


def feed_row(seq, **changes):
    row = {**GOOD, **changes}
    return (seq, "job", seq, row["name"], row["sku"], row["description"], row["category"],
            row["price"], row["stock"], row["weight_kg"])


CASES = [
    (dict(), []),
    (dict(price="$1,299.00"), []),
    (dict(price="1e2"), []),
    (dict(price="0.005"), []),
    (dict(price="0.004"), ["INVALID_PRICE"]),
    (dict(price="0.00"), ["INVALID_PRICE"]),
    (dict(price="1,5"), []),
    (dict(price="ten"), ["INVALID_PRICE"]),
    (dict(price="-3"), ["INVALID_PRICE"]),
    (dict(stock="+5"), []),
    (dict(stock="5.0"), ["INVALID_STOCK"]),
    (dict(stock="-1"), ["INVALID_STOCK"]),
    (dict(stock="2147483648"), ["INVALID_STOCK"]),
    (dict(stock="١٢"), []),
    (dict(weight_kg=""), ["INVALID_WEIGHT"]),
    (dict(weight_kg="-0.0004"), ["INVALID_WEIGHT"]),
    (dict(weight_kg="-0.000"), []),
    (dict(weight_kg="0.0004"), []),
    (dict(sku="AB"), ["INVALID_SKU"]),
    (dict(sku="ABC"), []),
    (dict(sku="A" * 64), []),
    (dict(sku="A" * 65), ["INVALID_SKU"]),
    (dict(sku="-ABC"), ["INVALID_SKU"]),
    (dict(sku="\tabc-1 "), []),
    (dict(sku="AB C"), ["INVALID_SKU"]),
    (dict(sku="ÄBC"), ["INVALID_SKU"]),
    (dict(name="   "), ["INVALID_NAME"]),
    (dict(name="x" * 256), ["OUT_OF_RANGE"]),
    (dict(category=" home & office "), []),
    (dict(category="HOME_AND_OFFICE"), ["INVALID_CATEGORY"]),
    (dict(category=""), ["INVALID_CATEGORY"]),
    (dict(price="10000000000"), ["OUT_OF_RANGE"]),
    (dict(price="1e50"), ["OUT_OF_RANGE"]),
    (dict(price="1e-99999999999"), ["INVALID_PRICE"]),
    (dict(weight_kg="1000000"), ["OUT_OF_RANGE"]),
    (dict(name=None, sku=None, description=None, category=None, price=None, stock=None, weight_kg=None),
     ["INVALID_SKU", "INVALID_NAME", "INVALID_CATEGORY", "INVALID_PRICE", "INVALID_STOCK", "INVALID_WEIGHT"]),
    (dict(name="", sku="", description="", category="", price="", stock="", weight_kg=""),
     ["INVALID_SKU", "INVALID_NAME", "INVALID_CATEGORY", "INVALID_PRICE", "INVALID_STOCK", "INVALID_WEIGHT"]),
]


def test_feed_validate_reasons(spark):
    rows = [feed_row(i, **changes) for i, (changes, _) in enumerate(CASES)]
    got = {r.seq: r for r in feed_validate(spark.createDataFrame(rows, FEED_COLS)).collect()}
    for i, (changes, reasons) in enumerate(CASES):
        assert got[i].reasons == reasons, (changes, got[i].reasons)


def test_feed_validate_typed_values(spark):
    rows = [feed_row(1, price="$1,299.005", weight_kg="0.3505", stock="١٢", sku=" ab-1 ",
                     category=" kitchen ", description=None)]
    r = feed_validate(spark.createDataFrame(rows, FEED_COLS)).first()
    assert r.price == Decimal("1299.01")
    assert r.weight_kg == Decimal("0.351")
    assert r.stock == 12
    assert r.sku == "ab-1"
    assert r.category == "KITCHEN"
    assert r.description == ""
    bad = feed_validate(spark.createDataFrame([feed_row(2, price="x", sku="-")], FEED_COLS)).first()
    assert bad.price is None and bad.sku is None


CHANGE_COLS = ("seq bigint, ts timestamp, action string, sku string, name string, description string, "
               "category string, price string, stock string, weight_kg string, version string")


def change(seq, action="create", version=None, **changes):
    row = {**GOOD, **changes}
    return (seq, None, action, row["sku"], row["name"], row["description"], row["category"],
            row["price"], row["stock"], row["weight_kg"], version)


def test_create_validate_zero_price_reported_only_alone(spark):
    rows = [change(1, price="0.00"), change(2, price="0.00", name=""), change(3, name="x" * 300),
            change(4, price="abc", stock="-1")]
    got = {r.seq: r for r in product_create_validate(spark.createDataFrame(rows, CHANGE_COLS)).collect()}
    assert got[1].field_errors == {"price": "INVALID_PRICE"} and not got[1].valid
    assert got[2].field_errors == {"name": "INVALID_NAME"}
    assert got[2].price == Decimal("0.00")
    assert got[3].field_errors == {"__general__": "OUT_OF_RANGE"}
    assert got[4].field_errors == {"price": "INVALID_PRICE", "stock": "INVALID_STOCK"}


def test_edit_validate_rules(spark):
    rows = [change(1, "edit", "3"), change(2, "edit", "-1"), change(3, "edit", "x", name=""),
            change(4, "edit", "2", sku="-bad"), change(5, "edit", "9223372036854775808"),
            change(6, "edit", " 7 ", price="0"), change(7, "edit", "abc", price="0")]
    got = {r.seq: r for r in product_edit_validate(spark.createDataFrame(rows, CHANGE_COLS)).collect()}
    assert got[1].valid and got[1].expected_version == 3
    assert got[2].row_error == "CONFLICT" and got[2].field_errors == {}
    assert got[3].row_error == "CONFLICT" and got[3].field_errors == {"name": "INVALID_NAME"}
    assert got[4].row_error == "NOT_FOUND" and got[4].field_errors == {} and got[4].sku == "-bad"
    assert got[4].name is None and got[4].expected_version is None
    assert got[5].row_error == "CONFLICT"
    assert got[6].field_errors == {"price": "INVALID_PRICE"} and got[6].expected_version == 7
    assert got[7].field_errors == {} and got[7].row_error == "CONFLICT"


@pytest.mark.parametrize("sku,qty,token,key,reasons", [
    ("ELE-1", 1, "tok", "k1", []),
    (" ELE-1 ", 2, " tok ", " k1 ", []),
    ("E", 1, "tok", "k", ["INVALID_SKU"]),
    ("ELE-1", 0, "tok", "k", ["INVALID_QUANTITY"]),
    ("ELE-1", None, "tok", "k", ["INVALID_QUANTITY"]),
    ("ELE-1", 1, "   ", "k", ["INVALID_TOKEN"]),
    ("ELE-1", 1, "t" * 256, "k", ["INVALID_TOKEN"]),
    ("ELE-1", 1, "tok", "k" * 129, ["INVALID_KEY"]),
    ("ELE-1", 1, "tok", "k" * 128, []),
    (None, -1, None, None, ["INVALID_SKU", "INVALID_QUANTITY", "INVALID_TOKEN", "INVALID_KEY"]),
])
def test_purchase_validate(spark, sku, qty, token, key, reasons):
    df = spark.createDataFrame([(1, sku, qty, token, key)],
                               "seq bigint, sku string, quantity int, payment_token string, idempotency_key string")
    r = purchase_validate(df).first()
    assert r.reasons == reasons
    assert r.valid == (not reasons)
    if not reasons:
        assert r.sku == sku.strip() and r.idempotency_key == key.strip() and r.payment_token == token.strip()
