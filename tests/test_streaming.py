"""Streaming jobs fed with files written by the test: results equal the batch jobs, across
a restart from the checkpoint."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from quarry.plans import trips
from quarry.schemas import TRIP_NAMES
from quarry.streaming.lineitem import daily_revenue, stream_daily_revenue
from tests.conftest import data_root
from tests.helpers import assert_same_rows

PIECES = 4


def _pieces(df, folder):
    """Write ``df`` as PIECES Parquet folders of consecutive rows."""
    ordered = df.withColumn("_row", F.monotonically_increasing_id())
    n = ordered.count()
    step = (n + PIECES - 1) // PIECES
    ranked = ordered.withColumn("_rank", F.row_number().over(
        Window.orderBy("_row")))
    paths = []
    for i in range(PIECES):
        path = os.path.join(folder, f"piece-{i}")
        (ranked.filter((F.col("_rank") > i * step) & (F.col("_rank") <= (i + 1) * step))
         .drop("_row", "_rank").repartition(1).write.parquet(path))
        paths.append(path)
    return paths


def _land(paths, landing, which):
    os.makedirs(landing, exist_ok=True)
    for i in which:
        for name in os.listdir(paths[i]):
            if name.startswith("part-"):
                os.link(os.path.join(paths[i], name), os.path.join(landing, f"piece-{i}.parquet"))


@pytest.fixture(scope="module")
def raw(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", "taxi_trips_raw.parquet")).select(*TRIP_NAMES)


def test_lineitem_stream_equals_batch(spark, tmp_path):
    lines = spark.read.parquet(os.path.join(data_root(), "sf0.001", "wh_lineitem.parquet"))
    paths = _pieces(lines, str(tmp_path / "pieces"))
    landing = str(tmp_path / "landing")
    _land(paths, landing, [0, 2])
    stream_daily_revenue(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"), max_files_per_trigger=1)
    _land(paths, landing, [1, 3])
    result = stream_daily_revenue(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert_same_rows(result.collect(), daily_revenue(lines).collect())


def test_stream_keeps_running_until_stopped(spark, tmp_path):
    lines = spark.read.parquet(os.path.join(data_root(), "sf0.001", "wh_lineitem.parquet"))
    paths = _pieces(lines, str(tmp_path / "pieces"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(paths, landing, [0])
    with ThreadPoolExecutor(1) as pool:
        result = pool.submit(stream_daily_revenue, spark, landing, out, str(tmp_path / "ck"), every="1 second")
        try:
            for i in range(1, PIECES):
                _wait_for(lambda: os.path.exists(os.path.join(out, f"snapshot_batch={i - 1}", "_SUCCESS")))
                _land(paths, landing, [i])
            _wait_for(lambda: os.path.exists(os.path.join(out, f"snapshot_batch={PIECES - 1}", "_SUCCESS")))
            _wait_for(lambda: len(os.listdir(out)) == 2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert_same_rows(result.result(timeout=60).collect(), daily_revenue(lines).collect())


def _wait_for(done, seconds=60):
    end = time.monotonic() + seconds
    while not done():
        assert time.monotonic() < end, "the stream made no progress"
        time.sleep(0.1)
