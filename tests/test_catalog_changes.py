"""Catalog change requests against a one-at-a-time model."""

import random
from datetime import datetime

import pandas as pd

from serial_models import serial_catalog_changes
from shopflow.plans import catalog_jobs
from shopflow.sources.tables import SCHEMAS


def test_catalog_change_apply_matches_serial_model(spark, sf001, out_dir):
    got = catalog_jobs.catalog_change_apply(spark, sf001, out_dir).toPandas()
    expected, state = serial_catalog_changes(pd.read_parquet(f"{sf001}/products.parquet"),
                                             pd.read_parquet(f"{sf001}/product_changes.parquet"))
    assert len(got) == len(expected)
    for r in got.itertuples():
        version = None if pd.isna(r.version_after) else int(r.version_after)
        assert (r.outcome, version) == expected[r.seq], r
    products = spark.read.parquet(f"{out_dir}/products.parquet").toPandas()
    for p in products.itertuples():
        assert p.version == state[p.sku]["version"]
        assert (p.deleted_at is None or pd.isna(p.deleted_at)) == state[p.sku]["live"]


def _products(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["products"])


def test_version_history_is_gapless_and_ends_in_the_final_catalog(spark, data_root, tmp_path):
    for scale in ("sf0.01", "odd"):
        root = f"{data_root}/{scale}"
        history = catalog_jobs.product_version_history(spark, root).toPandas()
        catalog_jobs.catalog_change_apply(spark, root, str(tmp_path / scale))
        final = spark.read.parquet(str(tmp_path / scale / "products.parquet")).toPandas()
        current = history[history.to_seq.isna()]
        columns = ["sku", "version", "name", "category", "price", "stock"]
        assert sorted(map(str, current[columns].itertuples(index=False))) == sorted(map(str, final[columns].itertuples(index=False)))
        for _, states in history[history.groupby("sku").sku.transform("size") > 1].sort_values("version").groupby("sku"):
            assert list(states.version) == list(range(states.version.iloc[0], states.version.iloc[0] + len(states)))
            assert list(states.to_seq)[:-1] == list(states.from_seq)[1:]
