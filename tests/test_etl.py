"""Extract -> transform -> load round trips on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow.operators import frames
from barflow.operators.frames import (filter_date_range, filter_tickers, flatten_columns,
                                      preview_head, union_by_name)
from barflow.operators.snapshots import _add_to_manifest
from barflow.plans.etl import (load_features, read_raw_csv, transform_pipeline, transform_runs,
                               write_features_csv, write_raw_csv)

RAW = ("Date date, Ticker string, Open double, High double, Low double, Close double, "
       "`Adj Close` double, Volume long, request_id long, revision_id long, run_date string")


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for t in ("BRK.B", "^IDX", "0700"):
        for i in range(1, 6):
            rows.append((dt.date(2023, 1, i), t, 1.0 * i, 1.0 * i + 1, 1.0 * i - 1,
                         0.1 + 1.0 / 3 * i if i != 3 else None, None, 100 * i, 7, i,
                         "2024_03_05"))
    return spark.createDataFrame(rows, RAW)


def manifest_of(spark, raw):
    return (raw.groupBy("run_date", "Ticker", "request_id").agg(F.count(F.lit(1)).alias("rows")))


def test_raw_csv_round_trip_keeps_values_and_ticker_text(spark, raw, tmp_path):
    root = str(tmp_path / "raw")
    write_raw_csv(raw, manifest_of(spark, raw), root)
    back = read_raw_csv(spark, root)
    assert sorted(back.select(*raw.columns).collect()) == sorted(raw.collect())
    assert {r.Ticker for r in back.collect()} == {"BRK.B", "^IDX", "0700"}
    only = read_raw_csv(spark, root, run_date="2024_03_05", tickers="0700")
    assert {r.Ticker for r in only.collect()} == {"0700"}


@pytest.mark.parametrize("include_keys", [True, False])
def test_features_round_trip(spark, raw, tmp_path, include_keys):
    feats = transform_runs(raw, 2, 2)
    root = str(tmp_path / "features")
    write_features_csv(feats, root, include_keys=include_keys)
    back = load_features(spark, root, "2024_03_05", 2, 2, include_keys=include_keys)
    expected = feats if include_keys else feats.drop("Date", "Ticker")
    assert back.columns == expected.columns
    assert sorted(back.collect()) == sorted(expected.collect())


def test_a_run_is_written_to_one_file_however_many_tasks_hold_it(spark, raw, tmp_path):
    write_features_csv(transform_runs(raw, 2, 2).repartition(5), str(tmp_path))
    assert len([*tmp_path.glob("run_date=*/*.csv")]) == 1


def test_tasks_grow_with_the_bars(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "TASK_ROWS", 1)
    day, run = dt.date(2023, 1, 1), dt.datetime(2023, 3, 1)
    spark.createDataFrame([(i, "A", day + dt.timedelta(i), 1.0, 1.0, 1.0, 1.0, 1.0, 5, run) for i in range(20)],
                          "revision_id long, ticker string, bar_date date, open_price double, high_price double, low_price double, "
                          "close_price double, adj_close double, volume long, published_at timestamp").write.parquet(f"{tmp_path}/bar_revisions.parquet")
    spark.createDataFrame([(1, run, ["A"], day, day + dt.timedelta(30), 3, 3)],
                          "request_id long, requested_at timestamp, tickers array<string>, start_date date, end_date date, "
                          "roll_avg_days int, ema_span int").write.parquet(f"{tmp_path}/fetch_requests.parquet")
    features = transform_pipeline(spark, str(tmp_path))
    assert features.rdd.getNumPartitions() == features.count() == 20


def test_several_tasks_write_the_folders_of_a_manifest(spark, tmp_path):
    manifest = spark.range(40).selectExpr("'A' AS Ticker", "id AS request_id", "1L AS rows", "concat('run', id) AS run_date")
    _add_to_manifest(manifest, str(tmp_path))
    files = [*tmp_path.glob("manifest/run_date=*/*.parquet")]
    assert len(files) == 40 and len({f.name.split("-")[1] for f in files}) > 1


def test_preview_is_earliest_rows_of_first_ticker(spark, raw):
    rows = preview_head(transform_runs(raw, 2, 2)).collect()
    assert [(r.Ticker, r.Date.day) for r in rows] == [("0700", d) for d in range(1, 6)]


def test_filters(spark, raw):
    assert filter_tickers(raw, "BRK.B").count() == 5
    assert filter_tickers(raw, ["BRK.B", "BRK.B", "^IDX"]).count() == 10
    assert filter_tickers(raw, "BRK.B,^IDX").count() == 0
    with pytest.raises(ValueError):
        filter_tickers(raw, [])
    got = filter_date_range(raw, "2023-01-02", "2023-01-04")
    assert sorted({r.Date.day for r in got.collect()}) == [2, 3]


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([(dt.date(2023, 1, 2), 1.0)], "Date date, Close double")
    b = spark.createDataFrame([(2.0, 1.5, dt.date(2023, 1, 3))],
                              "Close double, `Adj Close` double, Date date")
    out = union_by_name([a, b]).orderBy("Date").collect()
    assert [(r.Close, r["Adj Close"]) for r in out] == [(1.0, None), (2.0, 1.5)]


def test_flatten_two_level_columns(spark):
    df = spark.createDataFrame([((1.0,), (2.0,), dt.date(2023, 1, 2))],
                               "Close struct<AAPL: double>, Open struct<AAPL: double>, Date date")
    out = flatten_columns(df)
    assert out.columns == ["Close", "Open", "Date"]
    assert out.first().asDict() == {"Close": 1.0, "Open": 2.0, "Date": dt.date(2023, 1, 2)}


def test_flatten_several_tickers(spark):
    day, next_day = dt.date(2023, 1, 2), dt.date(2023, 1, 3)
    df = spark.createDataFrame([(day, (1.0, 2.0), (10,)), (next_day, (None, 3.0), (None,))],
                               "Date date, Close struct<AAPL: double, `BRK.B`: double>, Volume struct<AAPL: long>")
    out = flatten_columns(df)
    assert out.columns == ["Date", "Ticker", "Close", "Volume"]
    assert sorted(map(tuple, out.collect())) == [(day, "AAPL", 1.0, 10), (day, "BRK.B", 2.0, None), (next_day, "BRK.B", 3.0, None)]


def test_command_line_runs_a_job(spark, tiny_dir, tmp_path):
    from barflow.__main__ import main
    out = str(tmp_path / "stats")
    main(["plans.signals:return_stats", tiny_dir, out])
    back = spark.read.parquet(out)
    assert back.columns == ["Ticker", "n", "mean_return", "stddev_return", "min_return",
                            "max_return"]
    assert back.count() > 0
