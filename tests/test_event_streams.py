"""Relay retries, sales totals from repeated messages, streams that keep running, and the jobs in a row."""

import json
import os
import threading
import time
from collections import defaultdict
from datetime import datetime

import pandas as pd

from shopflow.operators import outbox as ob
from shopflow.plans import import_jobs, outbox_jobs
from shopflow.sources.tables import read_table

T0 = datetime(2026, 1, 1, 12)


def put_file(df, folder, place):
    """Write a table as one more file of a stream's folder, newer than those before."""
    os.makedirs(folder, exist_ok=True)
    staging = f"{folder}-{place}"
    df.coalesce(1).write.parquet(staging)
    (name,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.utime(os.path.join(staging, name), (1_700_000_000 + place, 1_700_000_000 + place))
    os.rename(os.path.join(staging, name), os.path.join(folder, f"{place}.parquet"))


def event(number, status="PENDING", retries=0):
    return (number, "order", f"order-{number % 3}", "OrderPlaced", "order-placed", "{}", status, retries, T0, None)


def test_outbox_is_reconciled_and_repaired(spark, data_root, tmp_path):
    root, out = f"{data_root}/sf0.01", str(tmp_path / "out")
    tables = {n: pd.read_parquet(f"{root}/{n}.parquet") for n in ("outbox_events", "import_jobs", "shop_orders", "order_lines")}
    first = tables["order_lines"].sort_values("id").drop_duplicates("order_id").set_index("order_id")
    needed = {("ImportRequested", i): {"importJobId": i} for i in tables["import_jobs"].id}
    for order in tables["shop_orders"].query("status == 'CONFIRMED'").itertuples():
        if order.id in first.index:
            line = first.loc[order.id]
            needed["OrderPlaced", order.id] = {"orderId": order.id, "sku": line.product_sku, "quantity": line.quantity,
                                               "total": str(order.total_amount)}

    def parsed(text):
        try:
            return json.loads(text)
        except ValueError:
            return None
    done = {j.id: j.accepted_rows for j in tables["import_jobs"].itertuples() if j.status == "COMPLETED"}
    others = set(tables["import_jobs"].id) - set(done)
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for source in needed:
        counts[source][0] = 1
    for job, rows in done.items():
        counts["ProductImported", job][0] = rows
    actions = {}
    for e in tables["outbox_events"].itertuples():
        doc = parsed(e.payload)
        if e.event_type not in ob.TOPICS:
            continue
        imported = e.event_type == "ProductImported"
        source = e.event_type, ((doc or {}).get("importJobId", "") if imported else e.aggregate_id)
        if needed.get(source) is not None and not isinstance(doc, dict):
            actions[e.id] = "RESTORED"
        elif e.status == "FAILED" and (source in needed or imported and isinstance(doc, dict)):
            actions[e.id] = "RETRIED"
        if imported and source[1] in others:
            continue
        counts[source][1] += 1
        counts[source][2] += source in needed and doc != needed[source]
        counts[source][3] += e.status == "FAILED"
    wrong = {(*k, *c) for k, c in counts.items() if c[0] != c[1] or c[2] or c[3]}
    assert {tuple(r) for r in outbox_jobs.event_reconciliation(spark, root).collect()} == wrong and wrong

    repairs = outbox_jobs.outbox_repair(spark, root, out).collect()
    assert {r.event_id: r.action for r in repairs if r.event_id is not None} == actions
    present = set(zip(tables["outbox_events"].event_type, tables["outbox_events"].aggregate_id))
    assert {(r.event_type, r.aggregate_id) for r in repairs if r.action == "WRITTEN"} == set(needed) - present
    assert outbox_jobs.outbox_repair(spark, [root, out], str(tmp_path / "again")).count() == 0
    repaired = spark.read.parquet(f"{out}/outbox_events.parquet").toPandas()
    assert repaired.id.is_unique and set(repaired[repaired.id.isin(actions)].status) == {"PENDING"}


def test_preview_shows_what_an_import_changes(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    preview = {r.sku: r for r in import_jobs.import_change_preview(spark, root).collect()}
    after = {p.sku: p for p in import_jobs.product_upsert(spark, root, str(tmp_path / "out")).collect()}
    before = {p.sku: p for p in read_table(spark, root, "products").collect()}
    assert set(after) - set(before) == {s for s, r in preview.items() if r.is_new}
    for sku, row in preview.items():
        old, new = before.get(sku), after[sku]
        assert (row.new_price, row.new_stock) == (new.price, new.stock)
        assert row.accepted_rows == new.version + 1 - (old.version + 1 if old else 0)
        values = ("name", "description", "category", "price", "stock", "weight_kg")
        assert row.changed == (old and [c for c in values if (getattr(old, c) or "") != (getattr(new, c) or "")]), row
        assert (row.old_price, row.old_stock) == ((old.price, old.stock) if old else (None, None))
