"""Empty feeds, odd files and partial reruns; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from barflow.functions.dates import parse_date_text
from barflow.operators.indicators import with_ema
from barflow.operators.snapshots import read_snapshot_rows, store_snapshots
from barflow.plans.feed_reports import quarantine_feed_rows
from barflow.sources import landed
from barflow.streaming.quarantine import stream_quarantine_feed

FEED = ("revision_id long, ticker string, bar_date date, open_price double, high_price double, low_price double, "
        "close_price double, adj_close double, volume long, published_at timestamp")
STORED = "run_date string, request_id long, Date date, Ticker string, Close double"


@pytest.mark.parametrize("n", [0, 1])
def test_quarantine_with_nothing_to_set_aside(spark, tmp_path, n):
    good = (1, "QVMT", dt.date(2024, 1, 2), 2.0, 3.0, 1.0, 2.5, None, 10, dt.datetime(2024, 1, 2, 22))
    spark.createDataFrame([good][:n], FEED).write.parquet(f"{tmp_path}/bar_revisions.parquet")
    assert quarantine_feed_rows(spark, str(tmp_path)).collect() == []
    assert stream_quarantine_feed(spark, str(tmp_path)).collect() == []


def test_landed_files_with_odd_cells(spark):
    texts = {"a/2024_01_05/E.csv": "", "a/2024_01_05/N.csv": "Date,Close,,,Close,Volume\n2024-01-02,1.5,x,y,9,nan\n2024-01-03,2.5,,,9,1234.0\n"}
    files = spark.createDataFrame([(p, dt.datetime(2024, 1, 5), t) for p, t in texts.items()], "file_path string, written_at timestamp, content string")
    assert landed.header_audit(files).count() == 2
    assert [(r.Close, r.Volume) for r in landed.scan_landed(files).orderBy("Date").collect()] == [(1.5, None), (2.5, 1234)]


def test_rerun_of_one_ticker_keeps_the_others(spark, tmp_path):
    day = dt.date(2024, 1, 2)

    def store(request, tickers, found):
        rows = spark.createDataFrame([("2024_01_05", request, day, t, float(request)) for t in found], STORED)
        decided = spark.createDataFrame([("2024_01_05", t, request) for t in tickers], "run_date string, Ticker string, request_id long")
        store_snapshots(spark, rows, decided, str(tmp_path))
        return {(r.Ticker, r.Close) for r in read_snapshot_rows(spark, str(tmp_path), rows.schema).collect()}

    assert store(1, ["AX", "BX"], ["AX", "BX"]) == {("AX", 1.0), ("BX", 1.0)}
    assert store(2, ["AX"], ["AX"]) == {("AX", 2.0), ("BX", 1.0)}
    assert store(3, ["AX"], []) == {("BX", 1.0)}


def test_date_with_offset(spark):
    row = spark.createDataFrame([("2024-01-02 00:00:00-05:00",)], "t string").select(parse_date_text("t").alias("d")).first()
    assert row.d == dt.date(2024, 1, 2)


def test_average_over_a_gap(spark):
    closes = [None, 1.0, None, 4.0]
    rows = spark.createDataFrame([("A", dt.date(2024, 1, 1 + i), c) for i, c in enumerate(closes)], "Ticker string, Date date, Close double")
    assert [r.EMA3 for r in with_ema(rows, [3]).orderBy("Date").collect()] == [None, 1.0, 1.0, 2.5]
