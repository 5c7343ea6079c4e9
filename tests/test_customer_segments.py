"""Customer segments: the figures against SQL, and the laws that a settled grouping keeps."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from quarry.plans.customer_segments import FIGURES, segment_customers
from quarry.sources.tables import TableFolder, Tables
from tests.conftest import data_root
from tests.helpers import assert_same_rows
from tests.test_warehouse_cases import DAY, D

FIGURES_SQL = """
SELECT o_custkey, date_diff('day', max(o_orderdate), (SELECT max(o_orderdate) FROM wh_orders)) AS recency_days,
       count(*) AS order_count, CAST(sum(o_totalprice) AS DECIMAL(25,2)) AS total_spend
FROM wh_orders WHERE o_custkey IN (SELECT c_custkey FROM wh_customer) GROUP BY o_custkey"""


def assert_settled(rows, k):
    figures = np.array([[float(r[c]) for c in FIGURES] for r in rows])
    spread = figures.std(axis=0)
    scaled = (figures - figures.mean(axis=0)) / np.where(spread == 0, 1, spread)
    segment = np.array([r.segment for r in rows])
    assert set(segment) == set(range(1, k + 1))
    centres = np.array([scaled[segment == s].mean(axis=0) for s in range(1, k + 1)])
    distances = np.sqrt(((scaled[:, None] - centres) ** 2).sum(axis=2))
    assert (distances[np.arange(len(rows)), segment - 1] - distances.min(axis=1)).max() <= 0.01 + 1e-9
    spend = [figures[segment == s][:, 2].mean() for s in range(1, k + 1)]
    assert spend == sorted(spend, reverse=True)
    assert len({tuple(r[c] for c in FIGURES) for r in rows}) == len({tuple(r[c] for c in [*FIGURES, "segment"]) for r in rows})


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_segments_are_settled(spark, tmp_path, scale):
    folder = os.path.join(data_root(), scale)
    con = duckdb.connect()
    for name in ("wh_orders", "wh_customer"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rows = segment_customers(TableFolder(spark, folder), str(tmp_path)).collect()
    assert_same_rows([tuple(r)[:-1] for r in rows], con.sql(FIGURES_SQL).fetchall())
    assert_settled(rows, 5)


def _segments(spark, folder, spending):
    """One order for each customer, on the same day."""
    t = Tables({"orders": spark.createDataFrame([(key, DAY(1995, 1, 1), D(spent)) for key, spent in enumerate(spending)],
                                                "o_custkey long, o_orderdate date, o_totalprice decimal(15,2)"),
                "customer": spark.range(len(spending)).withColumnRenamed("id", "c_custkey")})
    return segment_customers(t, str(folder)).collect()


@pytest.mark.parametrize("spending,k", [
    ([5] * 7, 1), ([5, 5, 9, 9, 9, 2, 2], 3), ([1, 2, 3, 4, 5], 5), ([1] * 500 + [2, 3, 4, 1000000], 5)])
def test_fewer_different_customers_than_segments(spark, tmp_path, spending, k):
    """Most figures are equal, so centres can start at the same place."""
    assert_settled(_segments(spark, tmp_path, spending), k)


def test_no_customers(spark, tmp_path):
    assert _segments(spark, tmp_path, []) == []
