"""Jobs whose result SQL can state, compared with DuckDB on the same tables."""

import pytest

from oracle import assert_same
from shopflow.plans import  import_jobs, outbox_jobs


def test_outbox_route_matches_sql(spark, data_root, out_dir):
    root = f"{data_root}/sf0.01"
    assert_same(outbox_jobs.outbox_route(spark, root, out_dir), root, outbox_jobs.OUTBOX_ROUTE_SQL)


def test_reject_reason_summary(spark, data_root):
    import json

    import pandas as pd

    root = f"{data_root}/sf0.01"
    got = {(r.import_job_id, r.reason): r.rejects
           for r in import_jobs.reject_reason_summary(spark, root).collect()}
    errors = pd.read_parquet(f"{root}/import_errors.parquet")
    want = {}
    for job, text in zip(errors.import_job_id, errors.error_reason):
        try:
            reasons = json.loads(text)
            if not isinstance(reasons, list) or not all(isinstance(x, str) for x in reasons):
                reasons = [text]
        except ValueError:
            reasons = [text]
        for reason in reasons:
            want[(job, reason)] = want.get((job, reason), 0) + 1
    assert got == want
