"""The warehouse reports as a suite: row counts agree with the reports, with and without broadcasts."""

from __future__ import annotations

import pytest

from quarry.plans import warehouse
from quarry.sources.tables import TableFolder
from tests.helpers import assert_same_rows


def test_row_counts_are_those_of_the_reports(spark, folder):
    t = TableFolder(spark, folder)
    expected = sorted(report(t).count() for _, report in warehouse.REPORTS)
    actual = warehouse.report_row_counts(t).collect()
    assert sorted(row[-1] for row in actual) == expected
    assert len(actual) == 22


@pytest.mark.parametrize("name", ["q05_local_supplier_volume", "q07_volume_shipping", "q09_product_profit"])
def test_shuffled_supplier_join_gives_the_same_rows(spark, folder, name):
    report = dict(warehouse.REPORTS)[name]
    expected = report(TableFolder(spark, folder)).collect()
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {key: spark.conf.get(key) for key in keys}
    try:
        for key in keys:
            spark.conf.set(key, "-1")
        assert_same_rows(report(TableFolder(spark, folder)).collect(), expected)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
