"""Order reads and key replays on hand-built rows, including odd ones.

Order ids, tokens, keys and the (partly broken) snapshots are made up for
the tests.
"""

from datetime import datetime
from decimal import Decimal

import pytest
from shopflow.operators import orders as ops
from shopflow.sources.tables import SCHEMAS

T0 = datetime(2026, 3, 1, 14, 5, 59, 999000)
A = "0a000000-0000-4000-8000-00000000000a"
B = "0b000000-0000-4000-8000-00000000000b"
C = "0c000000-0000-4000-8000-00000000000c"


@pytest.fixture()
def orders(spark):
    return spark.createDataFrame([
        (A, "CONFIRMED", Decimal("59.98"), "tok", "key-a", T0),
        (B, "REJECTED", Decimal("10.00"), "tok", "key-b", T0),
        (C, "CONFIRMED", Decimal("5.00"), "tok", "KEY-C", T0),
    ], SCHEMAS["shop_orders"])


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([
        (2, A, "ELE-1", 1, Decimal("29.99")), (1, A, "ELE-2", 1, Decimal("29.99")),
        (3, B, "ELE-1", 0, Decimal("10.00")), (4, "missing", "ELE-1", 1, Decimal("1.00")),
    ], SCHEMAS["order_lines"])


def test_filter_parameter(spark, orders):
    assert ops.order_filter(orders, " confirmed ").count() == 2
    assert ops.order_filter(orders, "Rejected").count() == 1
    assert ops.order_filter(orders, "bogus").count() == 3
    assert ops.order_filter(orders, None).count() == 3
    assert ops.order_count(orders, "  ").first().total == 3


def test_lookup_by_id(spark, orders, lines):
    requests = spark.createDataFrame([(A.upper(),), ("not-a-uuid",), (C,), ("0d000000-0000-4000-8000-00000000000d",),
                                      (" " + A,)], "requested_id string")
    got = {r.requested_id: r for r in ops.order_lookup(requests, orders, lines).collect()}
    assert got[A.upper()].found and [l.id for l in got[A.upper()].lines] == [1, 2]
    assert got[C].found and got[C].lines == []
    assert not got["not-a-uuid"].found and got["not-a-uuid"].status is None
    assert not got["0d000000-0000-4000-8000-00000000000d"].found
    assert not got[" " + A].found


def test_lookup_by_key_is_case_sensitive(spark, orders, lines):
    requests = spark.createDataFrame([("key-a",), ("key-c",), ("KEY-C",)], "requested_key string")
    got = {r.requested_key: r.found for r in ops.order_lookup_by_key(requests, orders, lines).collect()}
    assert got == {"key-a": True, "key-c": False, "KEY-C": True}


def test_totals_and_report(spark, orders, lines):
    products = spark.createDataFrame([
        (1, "ELE-1", "Phone", None, "ELECTRONICS", Decimal("1.00"), 1, Decimal("1.000"), 0, None, T0, T0),
        (2, "ELE-2", "Cable", None, "ELECTRONICS", Decimal("1.00"), 1, Decimal("1.000"), 0, T0, T0, T0),
    ], SCHEMAS["products"])
    totals = {r.id: r for r in ops.order_totals(orders, lines).collect()}
    assert totals[A].ok and totals[A].computed_total == Decimal("59.98")
    assert totals[B].bad_quantity and totals[B].total_mismatch and not totals[B].ok
    assert totals[C].empty_order and totals[C].computed_total == Decimal("0.00")
    report = {(r.order_id, r.line_id): r for r in ops.order_report(orders, lines, products).collect()}
    assert report[(A, 1)].product_name == "ELE-2"          # soft-deleted: falls back to the SKU
    assert report[(A, 2)].product_name == "Phone"
    assert report[(A, 2)].subtotal_label == "$29.99" and report[(A, 2)].total_label == "$59.98"
    assert report[(A, 2)].created_label == "2026-03-01 14:05"
    assert report[(C, None)].item_count == 0 and report[(C, None)].quantity is None
    assert (("missing", 4) not in report) and len(report) == 4
