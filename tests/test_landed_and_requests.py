"""Landed CSV text, CSV folders and extract requests, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow.sources import landed
from barflow.sources.requests import (expand_requests, rejected_requests, requested_tickers,
                                      stamp_run_date, valid_requests)

T0 = dt.datetime(2024, 3, 5, 12, 0, tzinfo=dt.timezone.utc)
BOM = "﻿"

# File texts below are made up for the test: a BOM with CRLF, a provider message,
# a repeated line, a second header, datetime dates, descending order, a Note column.
FILES = [
    ("prices/extract/2024_03_05/QVMT.csv",
     BOM + "Date,Close,High,Low,Open,Volume\r\n2023-01-03,41.25,43.5,40.75,42.5,730400\r\n"
     "2023-01-04,,44.0,41.0,42.0,\r\n"),
    ("pricesextract/2024_03_05/BRK.B.csv",
     "Date,Open,High,Low,Close,Adj Close,Volume\n2023-01-04 00:00:00,1,2,0.5,1.5,1.4,100.0\n"
     "2023-01-03 00:00:00,1,2,0.5,1.25,1.2,200.0\nDate error: no data, maybe delisted\n"
     "Date,Open,High,Low,Close,Adj Close,Volume\n2023-01-03 00:00:00,1,2,0.5,1.25,1.2,200.0\n"),
    ("archive/prices/extract/2024_03_05/0001234.XT.csv", "Date,Close,High,Low,Open,Volume\n"),
    ("prices/extract/2024_03_06/^IDX.csv",
     "Date,Open,High,Low,Close,Adj Close,Volume,Note\n2023-02-30,1,1,1,1,1,1,\nN/A,,,,,,,\n"
     "2023-03-01,1,2,0.5,1.5,1.5,7,late\n"),
]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame([(p, T0, c) for p, c in FILES],
                                 "file_path string, written_at timestamp, content string")


def test_tag_paths_keeps_ticker_text(files):
    got = {r.file_path: (r.root, r.run_date, r.Ticker)
           for r in landed.tag_paths(files).collect()}
    assert got["pricesextract/2024_03_05/BRK.B.csv"] == ("pricesextract/", "2024_03_05", "BRK.B")
    assert got["archive/prices/extract/2024_03_05/0001234.XT.csv"] == (
        "archive/prices/extract/", "2024_03_05", "0001234.XT")
    assert got["prices/extract/2024_03_06/^IDX.csv"][2] == "^IDX"


def test_header_audit(files):
    got = {r.file_path: r for r in landed.header_audit(files).collect()}
    a = got["prices/extract/2024_03_05/QVMT.csv"]
    assert (a.has_bom, a.crlf, a.header, a.has_adj_close, a.data_lines, a.bad_lines) == (
        True, True, "Date,Close,High,Low,Open,Volume", False, 2, 0)
    b = got["pricesextract/2024_03_05/BRK.B.csv"]
    assert (b.has_adj_close, b.data_lines, b.bad_lines) == (True, 5, 2)
    empty = got["archive/prices/extract/2024_03_05/0001234.XT.csv"]
    assert (empty.data_lines, empty.bad_lines) == (0, 0)
    idx = got["prices/extract/2024_03_06/^IDX.csv"]
    assert (idx.data_lines, idx.bad_lines) == (3, 2)


def test_parse_dates_never_fail(files):
    rows = landed.parse_dates(files).where(
        F.col("file_path").contains("IDX")).orderBy("line_no").collect()
    assert [(r.line_no, r.date_text, r.Date) for r in rows] == [
        (1, "2023-02-30", None), (2, "N/A", None), (3, "2023-03-01", dt.date(2023, 3, 1))]


def test_scan_binds_cells_by_header_name(files):
    bars = landed.ingest_landed(files)
    a = bars.where(F.col("Ticker") == "QVMT").orderBy("Date").collect()
    assert [(r.Date, r.Close, r.Open, r.Volume, r["Adj Close"]) for r in a] == [
        (dt.date(2023, 1, 3), 41.25, 42.5, 730400, None),
        (dt.date(2023, 1, 4), None, 42.0, None, None)]
    b = bars.where(F.col("Ticker") == "BRK.B").orderBy("Date").collect()
    assert [(r.Date, r.Close, r["Adj Close"], r.Volume) for r in b] == [
        (dt.date(2023, 1, 3), 1.25, 1.2, 200), (dt.date(2023, 1, 4), 1.5, 1.4, 100)]


def test_duplicate_dates_report_exact_repeats(files):
    rows = landed.duplicate_dates(files).collect()
    assert [(r.file_path, r.Date, r.n_lines, r.n_distinct) for r in rows] == [
        ("pricesextract/2024_03_05/BRK.B.csv", dt.date(2023, 1, 3), 2, 1)]


def test_newest_version_wins(spark):
    df = spark.createDataFrame(
        [("p/2024_01_01/X.csv", T0, "Date,Close\n2023-01-02,1\n"),
         ("p/2024_01_01/X.csv", T0 + dt.timedelta(hours=1), "Date,Close\n2023-01-02,2\n")],
        "file_path string, written_at timestamp, content string")
    assert [r.Close for r in landed.ingest_landed(df).collect()] == [2.0]


def test_csv_folder_round_trip(spark, tmp_path):
    root = tmp_path / "extract" / "2024_03_05"
    root.mkdir(parents=True)
    for name, text in [("0700.csv", "Date,Close,Volume\n2023-01-03,1.5,10\n"),
                       ("BRK.B.csv", "Date,Open,Close\n2023-01-03,2,2.5\n")]:
        (root / name).write_text(text)
    files = landed.read_csv_folder(spark, str(tmp_path / "extract"))
    got = {r.Ticker: (r.Close, r.Volume, r.Open) for r in landed.ingest_landed(files).collect()}
    assert got == {"0700": (1.5, 10, None), "BRK.B": (2.5, None, 2.0)}


REQ_SCHEMA = ("request_id long, requested_at timestamp, tickers array<string>, start_date date, "
              "end_date date, roll_avg_days int, ema_span int")
D1, D2 = dt.date(2023, 1, 1), dt.date(2023, 2, 1)


@pytest.fixture(scope="module")
def requests(spark):
    # Made-up requests with the usual typing accidents.
    rows = [
        (1, T0, ["AAPL", "MSFT", "AAPL", " msft", "AAPL,GOOG"], D1, D2, None, None),
        (2, T0, [], D1, D2, None, None),
        (3, T0, None, None, D2, 0, 0),
        (4, dt.datetime(2024, 3, 5, 23, 59, tzinfo=dt.timezone.utc), ["X"], D2, D1, 5, 3),
        (5, T0, ["Y"], D1, D2, 1, -1),
    ]
    return spark.createDataFrame(rows, REQ_SCHEMA)


def test_rejections_in_rule_order(requests):
    got = {r.request_id: r.reasons for r in rejected_requests(requests).collect()}
    assert got == {2: ["no_tickers"], 3: ["no_tickers", "no_start", "bad_window", "bad_span"],
                   5: ["bad_span"]}


def test_tickers_as_typed_first_position(requests):
    got = [(r.request_id, r.Ticker, r.ticker_pos)
           for r in requested_tickers(valid_requests(requests)).orderBy("request_id", "ticker_pos")
           .collect()]
    assert got == [(1, "AAPL", 1), (1, "MSFT", 2), (1, " msft", 4), (1, "AAPL,GOOG", 5), (4, "X", 1)]


def test_known_flag(spark, requests):
    feed = spark.createDataFrame([("AAPL",)], "Ticker string")
    got = {(r.request_id, r.Ticker): r.known for r in expand_requests(requests, feed).collect()}
    assert got[(1, "AAPL")] is True and got[(1, "MSFT")] is False


def test_run_label_ignores_session_time_zone(spark, requests):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = {r.request_id: r.run_date for r in stamp_run_date(requests).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[1] == "2024_03_05" and got[4] == "2024_03_05"
