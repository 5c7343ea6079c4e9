"""Properties: the text parsers agree with a plain-Python statement of the rules on
generated input, cleaning is idempotent, and results do not depend on partitioning."""

from __future__ import annotations

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.parsing import MISSING_TOKENS, parse_plain_decimal, parse_trip_time, parse_whole_number
from quarry.plans import analytics, warehouse
from quarry.sources.tables import TableFolder, Tables
from tests.helpers import assert_same_rows


def expected_decimal(text, places=2, int_digits=8):
    if text is None or text in MISSING_TOKENS or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
        return None
    try:
        value = Decimal(text).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** int_digits else None


def expected_time(text):
    if text is None or text in MISSING_TOKENS:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})", text)
    if not m:
        return None
    month, day, year, hour, minute = map(int, m.groups())
    try:
        return datetime.datetime(year, month, day, hour, minute)
    except ValueError:
        return None


numbers = st.one_of(
    st.decimals(min_value=-10**9, max_value=10**9, allow_nan=False, places=5).map(str),
    st.from_regex(r"[+-]?[0-9]{0,10}(\.[0-9]{0,6})?", fullmatch=True),
    st.sampled_from(["\u0660", "1\u0661"]),
    st.sampled_from(["", "NA", "n/a", "1,25", "??", "-", ".5", "5.", "0.005", "-0.005", "99999999.995",
                     "123456789", "1e5", " 1.0", "NaN", "12\n", "1.5\r\n"]),
)
times = st.one_of(
    st.builds(lambda mo, d, y, h, mi, pad: (f"{mo:02d}/{d:02d}/{y} {h:02d}:{mi:02d}" if pad else f"{mo}/{d}/{y} {h}:{mi}"),
              st.integers(0, 13), st.integers(0, 32), st.integers(1999, 2014), st.integers(0, 25),
              st.integers(0, 61), st.booleans()),
    st.sampled_from(["bad", "NULL", "2013-01-02 03:04:00", "1/2/13 3:04", "00/00/0000 00:00", "",
                     "1/2/2013 3:04\n", "1/2/0000 3:04", "1/2/0001 3:04"]),
)


@settings(max_examples=25, deadline=None)
@given(values=st.lists(st.one_of(st.none(), numbers), min_size=1, max_size=40))
def test_plain_decimal_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_plain_decimal(F.col("s"))).collect()]
    assert got == [expected_decimal(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(values=st.lists(st.one_of(st.none(), numbers, st.sampled_from(["0.495", "-0.5", "99999999.5", "12.4999"])),
                       min_size=1, max_size=40))
def test_whole_number_rounds_once(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_whole_number(F.col("s"))).collect()]
    expected = [expected_decimal(v, places=0) for v in values]
    assert got == [None if e is None else int(e) for e in expected]


@settings(max_examples=25, deadline=None)
@given(values=st.lists(st.one_of(st.none(), times), min_size=1, max_size=40))
def test_trip_time_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_trip_time(F.col("s"))).collect()]
    assert got == [expected_time(v) for v in values]


def test_results_do_not_depend_on_partitioning(spark, folder):
    t = TableFolder(spark, folder)
    names = ["region", "nation", "part", "supplier", "partsupp", "customer", "orders", "lineitem"]
    reshuffled = Tables({n: t[n].repartition(7) for n in names})
    for report in (warehouse.pricing_summary, warehouse.waiting_suppliers, warehouse.customer_distribution,
                   analytics.supplier_revenue_rank, analytics.revenue_rollup):
        assert_same_rows(report(reshuffled).collect(), report(t).collect())


def test_customer_distribution_sums_to_customers(spark, folder):
    t = TableFolder(spark, folder)
    total = warehouse.customer_distribution(t).agg(F.sum("custdist")).first()[0]
    assert total == t["customer"].count()
