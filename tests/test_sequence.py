"""Ordered allocation and prefix sums against brute force, with a hot key."""

import random

import pytest
from pyspark.sql import functions as F

from shopflow.operators import sequence
from shopflow.operators.sequence import allocate_in_order, exclusive_prefix_sum


def brute_force(rows, caps):
    left = dict(caps)
    taken = set()
    for key, seq, qty in sorted(rows, key=lambda r: r[1]):
        if qty <= left[key]:
            left[key] -= qty
            taken.add(seq)
    return taken


def test_allocation_matches_brute_force_over_many_rounds(spark):
    rng = random.Random(7)
    rows, caps = [], {}
    for seq in range(4000):
        key = "HOT" if rng.random() < 0.4 else f"K{rng.randrange(40)}"
        rows.append((key, seq * 3, rng.choice([1, 1, 2, 3, 5, 8, 50, 400])))
    for key in {r[0] for r in rows}:
        caps[key] = rng.choice([0, 1, 7, 60, 500, 10 ** 6])
    caps["HOT"] = 900
    cand = spark.createDataFrame(rows, "sku string, seq bigint, quantity int")
    cap = spark.createDataFrame(list(caps.items()), "sku string, cap int")
    got = {r.seq for r in allocate_in_order(cand, cap, bucket=64).collect()}
    assert got == brute_force(rows, caps)


def test_allocation_with_defaults(spark):
    rows = [("A", 1, 3), ("A", 2, 4), ("A", 3, 2), ("B", 1, 1)]
    cand = spark.createDataFrame(rows, "sku string, seq bigint, quantity int")
    cap = spark.createDataFrame([("A", 5), ("B", 0)], "sku string, cap int")
    assert {(r.sku, r.seq) for r in allocate_in_order(cand, cap).collect()} == {("A", 1), ("A", 3)}


def test_exclusive_prefix_sum(spark):
    rng = random.Random(3)
    rows = [("HOT" if i % 3 else f"k{i % 7}", i * 5 + rng.randrange(5), rng.randrange(10)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v int")
    got = {(r.k, r.seq): r.before for r in exclusive_prefix_sum(df, "k", "seq", "v", "before", bucket=16).collect()}
    for k, seq, _ in rows:
        assert got[(k, seq)] == sum(v for k2, s2, v in rows if k2 == k and s2 < seq)


@pytest.mark.parametrize("busy", [100, 10_000])
def test_serving_takes_few_rounds_only_for_busy_keys(spark, monkeypatch, busy):
    rng = random.Random(11)
    rows = [("HOT" if i % 3 else f"k{i % 7}", i * 5, rng.choice([1, 2, 3, 30, None])) for i in range(900)]
    caps, rounds = {"HOT": 500, **{f"k{i}": 10 * i for i in range(7)}}, []
    real = sequence.allocate_in_order
    monkeypatch.setattr(sequence, "allocate_in_order", lambda *a, **k: rounds.append(a[0].select("sku").distinct().collect()) or real(*a, **k))
    df = spark.createDataFrame([(*r, caps[r[0]]) for r in rows], "sku string, seq bigint, quantity int, cap int")
    got = {r.seq: (r.available, r.allocated) for r in
           sequence.serve_in_order(df, "sku", "seq", F.col("quantity"), "cap", busy=busy, bucket=64).collect()}
    left, expected = dict(caps), {}
    for sku, seq, want in rows:
        expected[seq] = (left[sku], want is not None and want <= left[sku])
        left[sku] -= want if expected[seq][1] else 0
    assert got == expected
    assert [[r.sku for r in keys] for keys in rounds] == ([["HOT"]] if busy == 100 else [])


def test_rows_joined_by_key_are_served_where_they_are(spark):
    rows = spark.range(70).select((F.col("id") % 7).alias("sku"), F.col("id").alias("seq"), F.lit(1).alias("quantity"))
    caps = spark.range(7).select(F.col("id").alias("sku"), F.lit(3).alias("cap"))
    served = sequence.serve_in_order(rows.hint("merge").join(caps, "sku"), "sku", "seq", F.col("quantity"), "cap")
    plan = served._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # one for each side of the join
    assert {r.seq for r in served.filter("allocated").collect()} == set(range(21))
