"""Values of the jobs that report on an import or a checkout, and of event envelopes.

The orders, jobs and feed rows built here are made up for the tests.
"""

import json
from datetime import datetime
from decimal import Decimal

import pandas as pd

from shopflow.operators.outbox import outbox_build
from shopflow.plans import import_jobs
from shopflow.sources.tables import SCHEMAS, read_table

T0 = datetime(2026, 1, 1)


def test_envelopes_of_jobs_rows_and_confirmed_orders(spark):
    jobs = spark.createDataFrame([("job-1", "f", "a.csv", "PENDING", 0, 0, 0, T0, None)], SCHEMAS["import_jobs"])
    accepted = spark.createDataFrame([(7, "LAMP-1", "job-1")], "seq bigint, sku string, import_job_id string")
    orders = spark.createDataFrame([
        ("o1", "CONFIRMED", Decimal("12.50"), "t", "k1", T0), ("o2", "REJECTED", Decimal("1.00"), "t", "k2", T0),
        ("o3", "CONFIRMED", Decimal("1.00"), "t", "k3", T0)], SCHEMAS["shop_orders"])
    lines = spark.createDataFrame([
        (2, "o1", "MUG-1", 1, Decimal("2.50")), (1, "o1", "LAMP-1", 2, Decimal("5.00")),
        (3, "o2", "MUG-1", 1, Decimal("1.00"))], SCHEMAS["order_lines"])
    got = {r.source: (r.aggregate_type, r.aggregate_id, r.event_type, json.loads(r.payload))
           for r in outbox_build(jobs, accepted, orders, lines).collect()}
    order = got.pop("order:o1")
    assert order[:3] == ("order", "o1", "OrderPlaced")
    assert {**order[3], "total": Decimal(order[3]["total"])} == {
        "orderId": "o1", "sku": "LAMP-1", "quantity": 2, "total": Decimal("12.50")}
    assert got == {
        "job:job-1": ("import-job", "job-1", "ImportRequested", {"importJobId": "job-1"}),
        "row:7": ("product", "LAMP-1", "ProductImported", {"sku": "LAMP-1", "importJobId": "job-1"})}


def test_search_after_import_reads_the_imported_catalog(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    import_jobs.feed_import(spark, sf001, out)
    catalog = read_table(spark, [sf001, out], "products").toPandas()
    text = catalog.name.str.lower() + "\n" + catalog.description.fillna("").str.lower()
    found = catalog[catalog.deleted_at.isna() & text.str.contains("lamp")].sort_values(["name", "id"]).head(12)
    got = import_jobs.catalog_after_import_search(spark, sf001).orderBy("position").collect()
    assert [(r.position, r.id, r.sku, r.stock) for r in got] == [
        (n, *row) for n, row in enumerate(found[["id", "sku", "stock"]].itertuples(index=False, name=None), 1)]
