"""Each report equals its reference SQL run by DuckDB over the same Parquet tables."""

import os

import duckdb
import pytest

from tests.compare import same_rows
from tidyledger import jobs
from tidyledger.plans.reference_sql import all_reference_sql, reference_sql

FEEDS = ["txn_feed", "stock_feed", "feedback_feed", "label_map", "stock_history", "carrier_feed"]


def _duck(folder):
    con = duckdb.connect()
    for t in FEEDS:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.exists(os.path.join(path, "txn_feed.parquet")):
        pytest.skip(f"no feeds in {path}")
    return path


@pytest.mark.parametrize("name", sorted(n for n in all_reference_sql() if hasattr(jobs, n)))
def test_report_matches_reference_sql(spark, folder, name):
    ours = getattr(jobs, name)(spark, folder)
    rel = _duck(folder).sql(reference_sql(name))
    assert ours.columns == rel.columns
    assert same_rows([tuple(r) for r in ours.collect()], rel.fetchall())
