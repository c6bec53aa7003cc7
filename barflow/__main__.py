"""Run one job and write its result.

    python -m barflow plans.features:crossover_signal <tables_dir> <output> [--format parquet]

The job is named as ``module:function`` below the ``barflow`` package; it is
called with the session and the tables folder, and its DataFrame is written to
``output`` (overwritten). Cluster settings come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from barflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="barflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module:function below barflow, e.g. plans.signals:return_stats")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    args = parser.parse_args(argv)

    module, _, name = args.job.partition(":")
    job = getattr(importlib.import_module(f"barflow.{module}"), name)
    owned = SparkSession.getActiveSession() is None
    spark = build_session(f"barflow {args.job}")
    writer = job(spark, args.tables_dir).write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    if owned:
        spark.stop()


if __name__ == "__main__":
    main()
