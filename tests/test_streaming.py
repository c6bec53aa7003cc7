"""Streaming jobs against their batch answers, over several files and a restart."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq

from barflow.operators.quality import split_by_rules
from barflow.plans.features import bar_columns, transform_bars
from barflow.plans.signals import signal_changes
from barflow.sources.feed import bar_versions, current_bars, distinct_versions
from barflow.streaming.crossover_events import current_events, start_event_stream
from barflow.streaming.quarantine import read_clean, read_quarantine, start_quarantine
from barflow.streaming.source import stream_table
from tests.helpers import assert_frames_match

UTC = dt.timezone.utc


def made_up_feed(n_files: int = 5) -> list[list[dict]]:
    """A small invented feed: two tickers, intraday versions, late corrections, copies."""
    rng = random.Random(5)
    rows, rid = [], 1
    start = dt.date(2023, 1, 2)
    for t, base in (("AAA", 50.0), ("^IDX", 3000.0)):
        price = base
        for i in range(80):
            day = start + dt.timedelta(days=i)
            price *= 1 + rng.uniform(-0.03, 0.03)
            pub = dt.datetime.combine(day, dt.time(21), UTC)
            rows.append(dict(revision_id=rid, ticker=t, bar_date=day, open_price=price,
                             high_price=price * 1.01, low_price=price * 0.99,
                             close_price=price if i % 17 else None, adj_close=None,
                             volume=1000 + i, published_at=pub))
            rid += 1
    fixes = []
    for r in rng.sample(rows, 25):
        fixes.append(dict(r, revision_id=rid, close_price=r["open_price"] * rng.choice([0.8, 1.25]),
                          published_at=r["published_at"] + dt.timedelta(days=rng.randint(3, 90))))
        rid += 1
    fixes.append(dict(rows[3], close_price=-1.0, revision_id=rid,
                      published_at=rows[3]["published_at"] + dt.timedelta(days=1)))
    stream = rows + fixes + rows[:7]
    size = -(-len(stream) // n_files)
    return [stream[i:i + size] for i in range(0, len(stream), size)]


SCHEMA = pa.schema([("revision_id", pa.int64()), ("ticker", pa.string()),
                    ("bar_date", pa.date32()), ("open_price", pa.float64()),
                    ("high_price", pa.float64()), ("low_price", pa.float64()),
                    ("close_price", pa.float64()), ("adj_close", pa.float64()),
                    ("volume", pa.int64()), ("published_at", pa.timestamp("us", tz="UTC"))])


def land(folder, chunks, first: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(chunks, start=first):
        pq.write_table(pa.Table.from_pylist(chunk, SCHEMA), f"{folder}/part-{i:03d}.parquet")
        time.sleep(0.01)


def batch_events(spark, tables):
    versions = bar_versions(spark.read.parquet(f"{tables}/bar_revisions.parquet"))
    return signal_changes(transform_bars(bar_columns(current_bars(versions)), 5, 3))


def test_event_stream_matches_batch_across_restart(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    chunks = made_up_feed()
    land(f"{tables}/bar_revisions.parquet", chunks[:2])
    q = start_event_stream(bar_versions(stream_table(spark, tables, "bar_revisions")),
                           f"{out}/changes", f"{out}/ckpt", window=5, span=3)
    q.awaitTermination()
    land(f"{tables}/bar_revisions.parquet", chunks[2:], first=2)
    q = start_event_stream(bar_versions(stream_table(spark, tables, "bar_revisions")),
                           f"{out}/changes", f"{out}/ckpt", window=5, span=3)
    q.awaitTermination()
    changes = spark.read.parquet(f"{out}/changes")
    assert changes.where("op = 'retract'").count() > 0
    assert_frames_match(current_events(changes).toPandas(),
                        batch_events(spark, tables).toPandas(), ["Ticker", "Date"])


def test_quarantine_stream_checks_each_version_once(spark, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    land(f"{tables}/bar_revisions.parquet", made_up_feed())
    versions = bar_versions(stream_table(spark, tables, "bar_revisions"))
    q = start_quarantine(versions, f"{out}/store", f"{out}/ckpt")
    q.awaitTermination()
    got = read_quarantine(spark, f"{out}/store").select("revision_id", "Ticker", "Date", "reasons")
    expected, _ = split_by_rules(distinct_versions(
        bar_versions(spark.read.parquet(f"{tables}/bar_revisions.parquet"))))
    expected = expected.select("revision_id", "Ticker", "Date", "reasons")
    assert got.count() > 0
    assert_frames_match(got.toPandas(), expected.toPandas(), ["revision_id"])
    clean = read_clean(spark, f"{out}/store")
    total = distinct_versions(bar_versions(spark.read.parquet(f"{tables}/bar_revisions.parquet")))
    assert clean.count() + got.count() == total.count()


def test_incremental_signal_equals_full_recompute():
    from barflow.streaming.crossover_events import extend_signal
    rng = random.Random(3)
    closes = [None if rng.random() < 0.1 else float("nan") if rng.random() < 0.05
              else round(rng.uniform(10, 12), 2) for _ in range(120)]
    n = len(closes)
    full = ([None] * n, [None] * n, [0] * n)
    extend_signal(closes, *full, 0, 30, 14)
    for cut in (1, 37, 100, 119):
        part = [v[:cut] + [None] * (n - cut) for v in full[:2]] + [full[2][:cut] + [0] * (n - cut)]
        extend_signal(closes, *part, cut, 30, 14)
        assert part[0] == full[0] and part[2] == full[2]
        assert all((a is None and b is None) or a == b for a, b in zip(part[1], full[1]))
