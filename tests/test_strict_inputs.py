"""Inputs that look right at first sight: JSON with a rest, odd file names, long fields, clock changes."""

import datetime as dt

from pyspark.sql import functions as F

from shopflow.functions.json import json_string_field, parse_json_text, reasons_from_text
from shopflow.functions.labels import minute_label, second_label
from shopflow.operators.audit import constraint_audit
from shopflow.operators.catalog import catalog_json_load
from shopflow.sources.feed_files import FEED_HEADER, feed_scan
from shopflow.sources.tables import SCHEMAS


def test_json_with_anything_left_over_is_not_json(spark):
    texts = ['["A"]', '["A"] junk', '["A"],["B"]', '{"a":"x"}', '{"a":"x"} }', '{"a":"x"},"b":{"a":"y"}', ' {"a":"x"} ', "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_json_text(F.col("t")).isNotNull(), reasons_from_text(F.col("t")), json_string_field(F.col("t"), "a")).collect()
    assert [r[1] for r in rows] == [True, False, False, True, False, False, True, False, False]
    assert [r[2] for r in rows[:3]] == [["A"], ['["A"] junk'], ['["A"],["B"]']]
    assert [r[3] for r in rows[3:7]] == ["x", None, None, "x"]


def test_product_document_with_a_rest_is_corrupt(spark):
    good = ('{"sku":"ABC-123","name":"Lamp","description":"","category":"ELECTRONICS","price":1.5,"weightKg":1,'
            '"stock":1,"version":0}')
    loaded = catalog_json_load(spark.createDataFrame([(good + " x",)], "document string"))
    assert [r.status for r in loaded.rows.collect()] == ["corrupt"]


def test_time_labels_are_utc_where_clocks_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    times = [dt.datetime(2026, 3, 8, 2, 30, 5, tzinfo=dt.UTC), dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=dt.UTC), None]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([(t,) for t in times], "t timestamp").select(minute_label(F.col("t")), second_label(F.col("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in rows] == [("2026-03-08 02:30", "2026-03-08 02:30:05"), ("1969-12-31 23:59", "1969-12-31 23:59:59"), (None, "-")]


def test_feed_files_with_odd_names_and_long_fields(spark, tmp_path):
    names = ["my feed é.csv", "a+b.csv", "50%25 off.csv"]
    for name in names:
        (tmp_path / name).write_text(f'{FEED_HEADER}\nLamp,"{"x" * 300_000}"\n', encoding="utf-8")
    manifest = spark.createDataFrame([(str(tmp_path / n), n) for n in names], "path string, import_job_id string")
    rows = feed_scan(spark, str(tmp_path), manifest).select("import_job_id", "name", F.length("sku"), "price").collect()
    assert sorted(map(tuple, rows)) == sorted((n, "Lamp", 300_000, None) for n in names)


def test_constraint_audit_checks_lengths_and_ignores_repeated_nulls(spark):
    def table(name, *rows):
        columns = SCHEMAS[name].fieldNames()
        return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], SCHEMAS[name])
    found = constraint_audit(
        table("products", {"sku": None}, {"sku": None}, {"sku": "A"}, {"sku": "A"}),
        table("shop_orders", {"idempotency_key": "k" * 129}), table("order_lines", {"product_sku": "s" * 65}),
        table("idem_keys"), table("import_jobs", {"original_filename": "f" * 256}), table("import_errors"),
        table("outbox_events", {"aggregate_type": "a" * 65, "aggregate_id": "a" * 256, "event_type": "e" * 129, "topic": "t" * 256}))
    counts = {(r.table_name, r.rule): r.violations for r in found.collect()}
    assert counts["products", "unique(sku)"] == 1 and counts["products", "unique(id)"] == 0
    lengths = {k: v for k, v in counts.items() if k[1].startswith("length")}
    assert sum(lengths.values()) == 7
