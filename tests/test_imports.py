"""Feed import: upsert versions, rejects, counters, the whole run and job states.

Jobs, feed rows and import messages built here are made up for the tests.
"""

from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd

from shopflow.operators import imports as imp
from shopflow.plans import import_jobs
from shopflow.sources.tables import SCHEMAS, read_table

T0 = datetime(2026, 1, 1)


def _feed(spark, rows):
    return spark.createDataFrame(
        [(seq, T0 + timedelta(seconds=seq), job, rn, raw, name, sku, None, "books", price, "1", "0.5")
         for seq, job, rn, raw, name, sku, price in rows], SCHEMAS["feed_rows"])


def test_upsert_versions_and_ids(spark):
    products = spark.createDataFrame([
        (10, "OLD-1", "Old", None, "BOOKS", Decimal("1.00"), 1, Decimal("0.100"), 4, None, T0, T0),
        (11, "GONE-1", "Gone", None, "BOOKS", Decimal("1.00"), 1, Decimal("0.100"), 2, T0, T0, T0),
    ], SCHEMAS["products"])
    feed = _feed(spark, [
        (1, "j", 1, "r1", "Old A", "OLD-1", "2"), (2, "j", 2, "r2", "New A", "NEW-1", "3"),
        (3, "j", 3, "r3", "Old B", "OLD-1", "4"), (4, "j", 4, "r4", "Gone", "GONE-1", "5"),
        (5, "j", 5, "r5", "New B", "NEW-1", "6"), (6, "j", 6, "r6", "Bad", "X", "7"),
    ])
    screened = imp.screen_feed(feed, products)
    merged = {r.sku: r for r in imp.product_upsert(products, screened.accepted, 11).collect()}
    assert merged["OLD-1"].version == 6 and merged["OLD-1"].name == "Old B" and merged["OLD-1"].id == 10
    assert merged["NEW-1"].version == 1 and merged["NEW-1"].price == Decimal("6.00")
    assert merged["NEW-1"].id == 11 + 1 + 2 and merged["NEW-1"].created_at == T0 + timedelta(seconds=2)
    assert merged["NEW-1"].updated_at == T0 + timedelta(seconds=5)
    assert merged["GONE-1"].version == 2 and merged["GONE-1"].name == "Gone"
    rejects = {r.seq: r.reasons for r in screened.new_rejects.collect()}
    assert rejects == {4: ["DELETED_SKU"], 6: ["INVALID_SKU"]}


def test_stored_rejects_win_and_bad_json_is_kept(spark):
    # Made-up stored rejects: one well-formed, one truncated JSON text.
    errors = spark.createDataFrame([(1, "j", 6, "stored", '["INVALID_NAME"]'), (2, "j", 9, "x", '["INV')],
                                   SCHEMAS["import_errors"])
    new = spark.createDataFrame([(6, "j", 6, "fresh", ["INVALID_SKU"]), (7, "j", 7, "r7", ["INVALID_PRICE"])],
                                "seq bigint, import_job_id string, row_number int, raw_line string, "
                                "reasons array<string>")
    got = {r.row_number: r for r in imp.import_rejects(new, errors).collect()}
    assert got[6].raw_line == "stored" and got[6].reasons == ["INVALID_NAME"] and got[6].stored
    assert got[9].reasons == ['["INV'] and got[7].stored is False


def test_feed_import_counts_and_rerun_runs_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "first")
    summary = import_jobs.feed_import(spark, sf001, out).toPandas()
    feed = pd.read_parquet(f"{sf001}/feed_rows.parquet")
    jobs = pd.read_parquet(f"{sf001}/import_jobs.parquet")
    running = jobs[jobs.status.isin(["PENDING", "PROCESSING"])]
    assert set(summary.import_job_id) == set(running.id)
    for r in summary.itertuples():
        assert r.total_rows == (feed.import_job_id == r.import_job_id).sum()
        assert r.accepted_rows + r.rejected_rows == r.total_rows
        assert r.events == r.accepted_rows and r.status == "COMPLETED"
    # Running again on the written tables finds no job to run.
    assert import_jobs.feed_import(spark, [sf001, out], str(tmp_path / "second")).count() == 0


def test_job_transitions(spark):
    jobs = spark.createDataFrame([
        ("p", "f1", "a.csv", "PENDING", 0, 0, 0, T0, None),
        ("r", "f2", "b.csv", "PROCESSING", 0, 0, 0, T0, None),
        ("c", "f3", "c.csv", "COMPLETED", 5, 4, 1, T0, T0),
        ("f", "f4", "d.csv", "FAILED", 0, 0, 0, T0, T0),
    ], SCHEMAS["import_jobs"])
    t = lambda s: T0 + timedelta(seconds=s)
    commands = spark.createDataFrame([
        (1, t(1), "p", "complete", 9, 9, 0), (2, t(2), "p", "claim", None, None, None),
        (3, t(3), "p", "fail", None, None, None), (4, t(4), "p", "complete", 1, 1, 0),
        (5, t(5), "r", "claim", None, None, None), (6, t(6), "r", "complete", 3, 2, 1),
        (7, t(7), "c", "fail", None, None, None), (8, t(8), "f", "claim", None, None, None),
    ], "seq bigint, ts timestamp, import_job_id string, action string, total_rows int, "
       "accepted_rows int, rejected_rows int")
    got = {r.id: r for r in imp.import_job_transition(jobs, commands).collect()}
    assert (got["p"].status, got["p"].completed_at, got["p"].total_rows) == ("FAILED", t(3), 0)
    assert (got["r"].status, got["r"].total_rows, got["r"].completed_at) == ("COMPLETED", 3, t(6))
    assert got["c"].status == "COMPLETED" and got["f"].status == "FAILED"


def test_triage_first_message_decides(spark):
    jobs = spark.createDataFrame([
        ("0a000000-0000-4000-8000-000000000001", "f", "a.csv", "PENDING", 0, 0, 0, T0, None),
        ("0a000000-0000-4000-8000-000000000002", "f", "a.csv", "COMPLETED", 0, 0, 0, T0, T0),
    ], SCHEMAS["import_jobs"])
    messages = spark.createDataFrame([
        (1, '{"importJobId":"0A000000-0000-4000-8000-000000000001"}'),
        (2, '{"importJobId":"0a000000-0000-4000-8000-000000000001"}'),
        (3, '{"importJobId":"0a000000-0000-4000-8000-000000000002"}'),
        (4, '{"importJobId":"0a000000-0000-4000-8000-00000000000"}'),
        (5, '{"importJobId":12}'), (6, "not json"),
        (7, '{"importJobId":"0a000000-0000-4000-8000-000000000009"}'),
    ], "event_id bigint, value string")
    got = {r.event_id: r.decision for r in imp.import_request_triage(messages, jobs).collect()}
    assert got == {1: "run", 2: "skip", 3: "skip", 4: "poison", 5: "poison", 6: "poison", 7: "skip"}


def test_error_list_positions(spark, sf001):
    got = {(r.import_job_id, r.row_number): r.position for r in import_jobs.import_error_list(spark, sf001).collect()}
    errors = pd.read_parquet(f"{sf001}/import_errors.parquet").sort_values(["import_job_id", "row_number", "id"])
    errors["position"] = errors.groupby("import_job_id").cumcount() + 1
    assert got == {(j, r): p for j, r, p in zip(errors.import_job_id, errors.row_number, errors.position)}
