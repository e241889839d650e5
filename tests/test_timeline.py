"""The shop's timeline against a model that serves one request at a time."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest

from serial_models import serial_timeline
from shopflow.operators import timeline
from shopflow.plans import timeline_jobs
from shopflow.plans.common import store
from shopflow.sources.tables import SCHEMAS

SOURCES = ["feed_rows", "product_changes", "purchases"]
START = datetime(2026, 1, 1)


def check(outcomes, products, expected):
    decided, values, stock, versions = expected
    assert len(outcomes) == len(decided)
    for r in outcomes:
        assert (r.outcome, r.version_after) == decided[SOURCES.index(r.source), r.seq], r
        made = r.source == "purchases" and not r.replayed and r.outcome == "CONFIRMED"
        assert (r.order_total is not None) == made or r.outcome == "PAYMENT_REJECTED", r
    assert len(products) == len({p.sku for p in products}) == len({p.id for p in products}) == len(versions)
    for p in products:
        assert (p.name, p.description or "", p.category, p.price, p.weight_kg) == values[p.sku], p
        assert p.version == versions[p.sku], p
        assert p.deleted_at or p.stock == stock[p.sku], p


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_timeline_matches_serial_model(spark, data_root, tmp_path, scale):
    root, out = f"{data_root}/{scale}", str(tmp_path / "out")
    outcomes = timeline_jobs.shop_timeline(spark, root, out).collect()
    expected = serial_timeline(*[pd.read_parquet(f"{root}/{n}.parquet") for n in (
        *SOURCES, "payments", "products", "idem_keys", "shop_orders")])
    check(outcomes, spark.read.parquet(f"{out}/products.parquet").collect(), expected)
    events = spark.read.parquet(f"{out}/outbox_events-added.parquet").collect()
    assert len({e.id for e in events}) == len(events) == sum(
        r.outcome in ("IMPORTED", "CONFIRMED") and not r.replayed for r in outcomes)


def busy_shop(rng, rows):
    """Made-up requests of which half name one SKU; its edits expect the version it has by then, or one nearby."""
    tables = {"feed_rows": [], "product_changes": [], "purchases": [], "payments": []}
    now, version, left = START, 3, 40
    for seq in range(rows):
        now += timedelta(seconds=rng.randrange(1, 3))
        hot = rng.random() < 0.5
        sku = "HOT-001" if hot else f"SKU-{rng.randrange(20):03}"
        price, stock, kind = rng.choice(["10", "12.50"]), rng.randrange(60), rng.random()
        if kind < 0.03:
            tables["feed_rows"].append((seq, now, "job", seq, "", f"Lamp {seq}", sku, None, "Electronics", price, str(stock), "1"))
            version, left = (version + 1, stock) if hot else (version, left)
        elif kind < 0.2:
            expected = version if rng.random() < 0.3 else max(0, version + rng.randrange(-4, 3))
            action = "edit" if hot or rng.random() < 0.8 else rng.choice(["create", "delete"])
            tables["product_changes"].append((seq, now, action, sku, f"Lamp {seq}", None, "Electronics", price, str(stock), "1",
                                              str(expected)))
            version, left = (version + 1, stock) if hot and expected == version else (version, left)
        else:
            key, quantity, answer = f"key-{seq}", rng.randrange(1, 6), rng.choice(["APPROVED"] * 5 + ["DECLINED", "UNAVAILABLE"])
            tables["purchases"].append((seq, now, sku, quantity, "token", key))
            tables["payments"].append((key, answer, None))
            if hot and answer == "APPROVED" and quantity <= left:
                version, left = version + 1, left - quantity
    return tables


@pytest.mark.parametrize("rows,bits", [(400, 2), (3000, 6)])
def test_a_busy_sku_is_replayed_in_chunks(spark, tmp_path, rows, bits):
    made = busy_shop(random.Random(rows), rows)
    made["products"] = [(1, "HOT-001", "Lamp", None, "ELECTRONICS", Decimal("10.00"), 40, Decimal("1.000"), 3, None, START, START)]
    frames = {n: spark.createDataFrame(made.get(n, []), SCHEMAS[n]) for n in (
        *SOURCES, "payments", "products", "idem_keys", "shop_orders", "order_lines", "outbox_events")}
    stored = []

    def keep(df, name):
        stored.append(name)
        return store(spark, df, str(tmp_path), name)
    replay = timeline.replay_shop(*frames.values(), (1, 0, 0), keep, chunk_bits=bits)
    plain = {n: pd.DataFrame(made.get(n, []), columns=SCHEMAS[n].fieldNames()) for n in frames}
    expected = serial_timeline(*[plain[n] for n in (*SOURCES, "payments", "products", "idem_keys", "shop_orders")])
    check(replay.outcomes.collect(), replay.products.collect(), expected)
    outcomes = [o for o, _ in expected[0].values()]
    assert outcomes.count("EDITED") > 5 and outcomes.count("CONFLICT") > 5 and outcomes.count("INSUFFICIENT_STOCK") > 5
    chunks, passes = rows / 2 / 2 ** bits, sum(n.startswith("timeline_results") for n in stored)
    assert 2 <= passes < chunks / 2


def test_results_of_a_chunk_hold_for_other_starts():
    rng = random.Random(5)
    agree = 0
    for _ in range(3000):
        requests = []
        for _ in range(rng.randrange(1, 7)):
            kind = rng.choice([0, 1, 2, 2, 3, 4, 4, 4, 4]) if rng.random() < 0.5 else 4
            requests.append((kind, (rng.randrange(2), 0), 100, rng.randrange(6), rng.randrange(5), rng.randrange(2)))
        guess, other = ([rng.choice([0, 1, 1, 1, 2]), rng.randrange(4), rng.randrange(2), 0, 100, rng.randrange(12)] for _ in "ab")
        guess, other = ([0] * 6 if s[0] == 0 else s for s in (guess, other))
        product = timeline.product_from(other)
        for r in requests:
            product.serve(*r)
        holds, after = timeline.after_chunk(timeline.chunk_results(guess, requests), other)
        if holds:
            agree += 1
            assert after == product.state(), (requests, guess, other)
    assert agree > 500


def test_products_deleted_or_created_early_settle_in_few_passes(spark, tmp_path):
    rows = []
    for seq in range(400):
        for sku, turn, kind in (("GONE-01", 20, timeline.DELETE), ("NEW-001", 10, timeline.FEED)):
            kind, stock = (kind, 500) if seq == turn else (timeline.PURCHASE, 1)
            rows.append((sku, seq, 2, seq, START, kind, 1, 1, 1000, stock, None, 1))
    events = spark.createDataFrame(rows, "sku string, at long, source int, seq long, ts timestamp, kind int, values1 long,"
                                         " values2 long, price long, stock long, version long, flag int")
    products = spark.createDataFrame([(1, "GONE-01", "Lamp", None, "ELECTRONICS", Decimal("10.00"), 40, Decimal("1.000"), 3,
                                       None, START, START)], SCHEMAS["products"])
    stored = []

    def keep(df, name):
        stored.append(name)
        return store(spark, df, str(tmp_path), name)
    decided = timeline.replay_timeline(events, products, keep, chunk_bits=3).where("source >= 0").collect()
    served = {sku: sorted(r.seq for r in decided if r.sku == sku and r.outcome == "ALLOCATED") for sku in ("GONE-01", "NEW-001")}
    assert served == {"GONE-01": list(range(20)), "NEW-001": list(range(11, 400))}
    assert {r.ts for r in decided} == {START}
    assert sum(n.startswith("timeline_results") for n in stored) <= 4
