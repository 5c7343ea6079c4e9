"""Loaders and publishing: the trip CSV reader, the pipe-delimited reader, the catalog
writer, and hand-built integrity violations."""

from __future__ import annotations

import bz2
import datetime
import os
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from quarry.operators.integrity import foreign_key_check, primary_key_check, warehouse_integrity
from quarry.schemas import WAREHOUSE_TABLES, warehouse_names, warehouse_schema
from quarry.sources import trip_files
from quarry.sources.delimited import LoadRejected, load_delimited, load_warehouse
from quarry.sources.tables import Tables
from quarry.sources.trip_files import clean_trips_table, load_trip_file, read_trips_csv

# Made-up trip lines for the test: valid, unpadded, junk time, quoted field with a comma.
TRIP_LINES = [
    "M1,L1,01/02/2013 03:04,01/02/2013 03:14,600,1.50,-73.99,40.75,-73.97,40.76,CRD,8.00,0.50,0.50,2.00,0.00,11.00",
    "M1,L2,1/2/2013 3:04,1/2/2013 3:14,600,0.004,-73.99,40.75,-73.97,40.76,CSH,5.00,0.50,0.50,0,0.00,6.00",
    'M2,"L,3",bad,NULL,NA,abc,0,0,0,0,,n/a,0.50,0.50,,0.00,0.00',
]


def _write_bz2(path, lines):
    with bz2.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_read_trips_csv_by_position(spark, tmp_path):
    path = str(tmp_path / "trips.csv.bz2")
    _write_bz2(path, TRIP_LINES)
    rows = read_trips_csv(spark, path).collect()
    assert len(rows) == 3
    assert rows[2].hack_license == "L,3" and rows[2].pickup_datetime == "bad"


def test_missing_file_fails_loudly(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_trips_csv(spark, str(tmp_path / "absent.csv.bz2")).collect()


def test_load_append_overwrite_and_clean(spark, tmp_path):
    path = str(tmp_path / "trips.csv.bz2")
    _write_bz2(path, TRIP_LINES)
    base = str(tmp_path / "tables")
    load_trip_file(spark, path, "loader_test.trips", base, mode="overwrite")
    load_trip_file(spark, path, "loader_test.trips", base, mode="append")
    assert spark.table("loader_test.trips").count() == 6
    table = load_trip_file(spark, path, "loader_test.trips", base, mode="overwrite")
    assert table.count() == 3
    row = {r.hack_license: r for r in table.collect()}["L,3"]
    assert row.pickup_datetime == datetime.datetime(2013, 1, 1, 12, 2)
    assert row.trip_distance == Decimal("0.00") and row.fare_amount == Decimal("0.00")
    assert row.payment_type == "UNK" and row.trip_time_in_secs is None
    cleaned = clean_trips_table(spark, "loader_test.trips", base)
    assert sorted(r.hack_license for r in cleaned.collect()) == ["L1"]
    assert clean_trips_table(spark, "loader_test.trips", base).count() == 1


def test_a_task_loads_a_bounded_part_of_the_trip_text(spark, tmp_path, monkeypatch):
    folder = tmp_path / "trips"
    folder.mkdir()
    for i in range(8):
        _write_bz2(str(folder / f"part-{i}.csv.bz2"), TRIP_LINES)
    monkeypatch.setattr(trip_files, "BYTES_A_TASK", 1000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    table = load_trip_file(spark, str(folder), "loader_test.trips_in_parts", str(tmp_path / "tables"), mode="overwrite")
    assert len(table.inputFiles()) == 8 and table.count() == 24
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


@pytest.mark.parametrize("header,trailing", [(True, True), (True, False), (False, True), (False, False)])
def test_delimited_reader_variants(spark, tmp_path, header, trailing):
    end = "|" if trailing else ""
    lines = ([f"{'|'.join(warehouse_names('region'))}{end}"] if header else []) + [
        f"0|AFRICA|plain{end}", f'1|"AMERICA|with quote{end}', f"2|ASIA|{end}"]
    path = tmp_path / "region.tbl"
    path.write_text("\n".join(lines) + "\n")
    rows = load_delimited(spark, str(path), "region", header=header, trailing_delimiter=trailing).collect()
    assert [tuple(r) for r in rows] == [(0, "AFRICA", "plain"), (1, '"AMERICA', "with quote"), (2, "ASIA", "")]


def test_delimited_reader_fails_on_bad_number(spark, tmp_path):
    path = tmp_path / "region.tbl"
    path.write_text("r_regionkey|r_name|r_comment|\nx|AFRICA|c|\n")
    with pytest.raises(Exception):
        load_delimited(spark, str(path), "region").collect()


def _tiny_warehouse(spark, **overrides):
    day = datetime.date(1995, 1, 1)
    rows = {
        "region": [(0, "ASIA", "c")],
        "nation": [(0, "JAPAN", 0, "c")],
        "part": [(1, "p", "m", "b", "t", 1, "c", Decimal("1.00"), "c")],
        "supplier": [(1, "s", "a", 0, "p", Decimal("1.00"), "c")],
        "partsupp": [(1, 1, 1, Decimal("1.00"), "c")],
        "customer": [(1, "c", "a", 0, "p", Decimal("1.00"), "s", "c")],
        "orders": [(1, 1, "F", Decimal("1.00"), day, "1-URGENT", "k", 0, "c")],
        "lineitem": [(1, 1, 1, 1, Decimal("1"), Decimal("1"), Decimal("0"), Decimal("0"), "N", "O", day, day, day,
                      "NONE", "AIR", "c")],
    }
    rows.update(overrides)
    return Tables({n: spark.createDataFrame(rows[n], _nullable(warehouse_schema(n))) for n in WAREHOUSE_TABLES})


def _nullable(schema):
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def test_integrity_clean_tables_have_no_violation(spark):
    report = warehouse_integrity(_tiny_warehouse(spark)).collect()
    assert report and all(r.violations == 0 for r in report)
    names = {(r.table_name, r.constraint_name) for r in report}
    assert ("lineitem", "fk_l_partkey_l_suppkey") in names and ("orders", "primary_key") in names


def test_integrity_one_violation_each(spark):
    day = datetime.date(1995, 1, 1)
    line = (1, 1, 1, 1, Decimal("1"), Decimal("1"), Decimal("0"), Decimal("0"), "N", "O", day, day, day, "NONE", "AIR", "c")
    t = _tiny_warehouse(
        spark,
        nation=[(0, "JAPAN", 0, None), (1, None, 0, "c")],
        supplier=[(1, "s", "a", 0, "p", Decimal("1.00"), "c" * 102), (2, "s2", "a", 0, "p", Decimal("1.00"), "c")],
        part=[(1, "p", "m", "b", "t", 1, "c", Decimal("1.00"), "c"), (2, "p", "m", "b", "t", 1, "c", Decimal("1.00"), "c")],
        partsupp=[(1, 1, 1, Decimal("1.00"), "c")],
        lineitem=[line, line, (1, 2, 2, 2) + line[4:]],
    )
    got = {(r.table_name, r.constraint_name): r.violations for r in warehouse_integrity(t).collect()}
    assert got[("nation", "n_name_not_null")] == 1
    assert got[("nation", "n_comment_length")] == 0
    assert ("nation", "n_comment_not_null") not in got
    assert got[("supplier", "s_comment_length")] == 1
    assert got[("lineitem", "primary_key")] == 1
    # part 2 and supplier 2 both exist, but the pair is not offered in partsupp.
    assert got[("lineitem", "fk_l_partkey_l_suppkey")] == 1
    assert sum(got.values()) == 4


def test_key_checks_count_null_keys_and_skip_null_children(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (None, 3)], "k long, v long")
    assert primary_key_check("t", df, ["k"]).first().violations == 2
    parent = spark.createDataFrame([(1,)], "k long")
    child = spark.createDataFrame([(1,), (2,), (None,)], "c long")
    assert foreign_key_check("t", child, ["c"], parent, ["k"]).first().violations == 1


def test_strict_load_refuses_and_publishes_nothing(spark, tmp_path):
    files = {}
    for table in WAREHOUSE_TABLES:
        names = warehouse_names(table)
        path = tmp_path / f"{table}.tbl"
        body = {
            "region": "0|ASIA|c|", "nation": "0|JAPAN|0|c|", "part": "1|p|m|b|t|1|c|1.00|c|",
            "supplier": "1|s|a|0|p|1.00|c|", "partsupp": "1|1|1|1.00|c|", "customer": "1|c|a|0|p|1.00|s|c|",
            "orders": "1|1|F|1.00|1995-01-01|1-URGENT|k|0|c|",
            "lineitem": "1|1|1|1|1.00|1.00|0.00|0.00|N|O|1995-01-01|1995-01-01|1995-01-01|NONE|AIR|c|\n"
                        "1|1|1|1|1.00|1.00|0.00|0.00|N|O|1995-01-01|1995-01-01|1995-01-01|NONE|AIR|c|",
        }[table]
        path.write_text("|".join(names) + "|\n" + body + "\n")
        files[table] = str(path)
    with pytest.raises(LoadRejected):
        load_warehouse(spark, files, "strict_loader", str(tmp_path / "t1"), strict=True)
    assert not spark.catalog.tableExists("strict_loader.lineitem")
    report = load_warehouse(spark, files, "lenient_loader", str(tmp_path / "t2"))
    bad = [(r.table_name, r.constraint_name) for r in report.collect() if r.violations]
    assert bad == [("lineitem", "primary_key")]
    assert spark.table("lenient_loader.lineitem").count() == 2
