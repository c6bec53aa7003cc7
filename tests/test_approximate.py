"""Approximate and parameterised jobs against brute-force answers on the odd tables."""

from __future__ import annotations

import numpy as np
import pandas as pd

from barflow.plans import extract, feed_reports, signals
from tests.conftest import duck


def test_distinct_tickers_daily_within_bounds(spark, odd_dir):
    got = feed_reports.approx_distinct_tickers_daily(spark, odd_dir).toPandas()
    exact = duck(odd_dir).execute("""
        SELECT CAST(timezone('UTC', published_at) AS DATE) AS published_day,
               count(DISTINCT revision_id) AS versions, count(DISTINCT ticker) AS tickers
        FROM bar_revisions GROUP BY 1""").fetchdf()
    got["published_day"] = pd.to_datetime(got["published_day"])
    exact["published_day"] = pd.to_datetime(exact["published_day"])
    m = got.merge(exact, on="published_day", how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["versions_x"] == m["versions_y"]).all()
    assert (np.abs(m["approx_tickers"] - m["tickers"]) <= 0.05 * m["tickers"]).all()


def test_heavy_tickers_shares(spark, odd_dir):
    got = feed_reports.approx_heavy_tickers(spark, odd_dir).toPandas().set_index("Ticker")
    share = duck(odd_dir).execute("""
        SELECT ticker, count(*) / sum(count(*)) OVER () AS share
        FROM bar_revisions GROUP BY 1""").fetchdf().set_index("ticker")["share"]
    assert set(share[share >= 0.01].index) <= set(got.index)
    assert not set(share[share < 0.005].index) & set(got.index)
    for t, row in got.iterrows():
        assert abs(row["share_estimate"] - share[t]) <= 0.0025


def test_return_percentiles_rank_bounds(spark, odd_dir):
    got = signals.approx_return_percentiles(spark, odd_dir).toPandas().set_index("Ticker")
    feats = duck(odd_dir).execute(
        f"SELECT \"Ticker\", \"DailyReturn\" FROM ({signals._F}) f "
        "WHERE \"DailyReturn\" IS NOT NULL").fetchdf()
    for t, grp in feats.groupby("Ticker"):
        r = np.sort(grp["DailyReturn"].to_numpy())
        n = len(r)
        assert got.loc[t, "n"] == n
        for q, col in zip((0.01, 0.05, 0.5, 0.95, 0.99), ("p01", "p05", "p50", "p95", "p99")):
            v = got.loc[t, col]
            assert np.isclose(r, v, rtol=0, atol=0).any() or (r == v).any()
            # Tied returns (exact zeros on flat closes) share one value, so the
            # value's ranks span [count(< v) + 1, count(<= v)]; q * n must fall
            # within that span widened by the error bound.
            lo, hi = int((r < v).sum()) + 1, int((r <= v).sum())
            tol = 0.01 * n + 1
            assert lo - tol <= q * n <= hi + tol


def test_snapshot_diff_matches_brute_force(spark, odd_dir):
    rows = duck(odd_dir).execute(extract.SNAPSHOT_ROWS_SQL).fetchdf()
    labels = sorted(rows["run_date"].unique())
    a, b = labels[-2], labels[-1]
    got = extract.snapshot_diff(spark, odd_dir, a, b).toPandas()
    ra = rows[rows.run_date == a].set_index(["Ticker", "Date"])
    rb = rows[rows.run_date == b].set_index(["Ticker", "Date"])
    expected = {}
    for key in set(ra.index) | set(rb.index):
        ina, inb = key in ra.index, key in rb.index
        if ina and inb and ra.loc[key, "revision_id"] == rb.loc[key, "revision_id"]:
            continue
        status = "added" if not ina else "removed" if not inb else "changed"
        expected[(key[0], pd.Timestamp(key[1]).date())] = status
    assert {(r.Ticker, r.Date): r.status for r in got.itertuples()} == expected
    default = extract.snapshot_diff(spark, odd_dir).count()
    assert default == len(got)
