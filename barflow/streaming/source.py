"""Streaming reads of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` as a stream; ``max_files_per_trigger`` limits a micro-batch.

    The table may be one Parquet file or a folder of part files; new files
    landing later are picked up by the running query. The path is written as a
    glob (``.parque[t]``) because the file source only lists folders, and a
    glob lets it match a single file as well.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parque[t]"
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
