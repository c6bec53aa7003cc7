"""Landed CSV files: per-ticker bar files written by earlier extract runs.

Each file is one row holding its whole text, so parsing is row-local: lines,
cells and header binding are computed with Spark's higher-order array
functions, without a shuffle and without Python.

Rules for a file's text: a leading byte-order mark is dropped, lines split at
LF with a trailing CR removed, empty lines are skipped, and the first line is
the header. A *good* line has as many cells as the header and a first cell
that is a yyyy-MM-dd date (optionally followed by a space and a time). Cells
bind to the header by name, so files with different column orders line up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barflow.functions.dates import parse_date_text
from barflow.operators.latest import latest_per_key
from barflow.schema import BAR_TYPES, DATE, PRICE_COLUMNS, TICKER, VOLUME
from barflow.sources.requests import RUN_DATE
from barflow.sources.tables import read_table

LANDED_TABLE = "landed_files"
#: Columns that are no bar column, as a map from name to text.
EXTRA = "extra"
BOM = "﻿"


def read_deliveries(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """File versions as delivered, some of them repeatedly; enough where only each path's newest counts."""
    return read_table(spark, tables_dir, LANDED_TABLE).select(*(columns or ("file_path", "written_at", "content")))


def read_landed(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Distinct file versions, whole or with some columns, which must include path and time.

    Rows equal in (file_path, written_at) are whole-row copies, so a plain
    ``distinct`` is exact and runs as a hash aggregate.
    """
    return read_deliveries(spark, tables_dir, *columns).distinct()


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """CSV files on disk as (file_path, written_at, content), one row per whole file."""
    return (spark.read.text(path, wholetext=True, pathGlobFilter="*.csv",
                            recursiveFileLookup=True)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_modification_time").alias("written_at"),
                    F.col("value").alias("content")))


def newest_versions(files: DataFrame) -> DataFrame:
    """The latest written version of every file path."""
    return latest_per_key(files, ("file_path",), [F.col("written_at").desc()])


def tag_paths(files: DataFrame) -> DataFrame:
    """Add root, run_date and Ticker derived from ``<root>/<run>/<Ticker>.csv``.

    The ticker is the file name without ``.csv`` and is kept as text, so
    ``0001234.XT``, ``^ABCDE`` and ``ABCDE.B`` survive unchanged.
    """
    path = F.col("file_path")
    return files.withColumns({
        "root": F.regexp_extract(path, r"^(.*/)?[^/]*/[^/]*$", 1),
        RUN_DATE: F.regexp_extract(path, r"([^/]*)/[^/]*$", 1),
        TICKER: F.regexp_replace(F.regexp_extract(path, r"([^/]*)$", 1), r"\.csv$", ""),
    })


def _lines(content: Column) -> Column:
    text = F.regexp_replace(content, "^" + BOM, "")
    lines = F.transform(F.split(text, "\n", -1), lambda l: F.regexp_replace(l, "\r$", ""))
    return F.filter(lines, lambda l: l != "")


def _cells(line: Column) -> Column:
    return F.split(line, ",", -1)


def with_layout(files: DataFrame) -> DataFrame:
    """Add header, header cells and the data lines (non-empty lines after the header)."""
    lines = _lines(F.col("content"))
    return (files.withColumn("__lines", lines)
            .withColumn("header", F.try_element_at(F.col("__lines"), F.lit(1)))
            .withColumn("header_cells", _cells(F.col("header")))
            .withColumn("data", F.slice(F.col("__lines"), 2, F.greatest(F.size("__lines"), F.lit(1))))
            .drop("__lines"))


def is_good_line(line: Column, n_cells: Column) -> Column:
    cells = _cells(line)
    return (F.size(cells) == n_cells) & parse_date_text(F.element_at(cells, 1)).isNotNull()


def header_audit(files: DataFrame) -> DataFrame:
    """Per file version: header, byte-order mark, CR LF, Adj Close, line counts, bad lines."""
    laid = with_layout(files)
    n = F.size("header_cells")
    return laid.select(
        "file_path", "written_at",
        F.col("header"),
        F.startswith(F.col("content"), F.lit(BOM)).alias("has_bom"),
        F.contains(F.col("content"), F.lit("\r\n")).alias("crlf"),
        F.coalesce(F.array_contains("header_cells", "Adj Close"), F.lit(False)).alias("has_adj_close"),
        F.size("data").cast("int").alias("data_lines"),
        F.size(F.filter("data", lambda l: ~is_good_line(l, n))).cast("int").alias("bad_lines"),
    )


def data_lines(files: DataFrame) -> DataFrame:
    """One row per data line: file_path, written_at, line_no (1-based), the line and its cells.

    Columns other than the file text pass through.
    """
    laid = with_layout(files)
    extra = [c for c in laid.columns
             if c not in ("file_path", "written_at", "content", "header", "header_cells", "data")]
    return laid.select(
        "file_path", "written_at", *extra, "header_cells",
        F.posexplode("data").alias("__pos", "line"),
    ).select("file_path", "written_at", *extra,
             (F.col("__pos") + 1).cast("int").alias("line_no"),
             "line", "header_cells", _cells(F.col("line")).alias("cells"))


def parse_dates(files: DataFrame) -> DataFrame:
    """Every data line's first cell as written and as a date (NULL when it is not one)."""
    lines = data_lines(files)
    first = F.element_at("cells", 1)
    return lines.select("file_path", "written_at", "line_no", first.alias("date_text"),
                        parse_date_text(first).alias(DATE))


def good_lines(files: DataFrame) -> DataFrame:
    """Data lines that bind to the header, with their parsed Date."""
    lines = data_lines(files)
    return (lines.where(F.size("cells") == F.size("header_cells"))
            .withColumn(DATE, parse_date_text(F.element_at("cells", 1)))
            .where(F.col(DATE).isNotNull()))


def _cell(name: str) -> Column:
    value = F.get("cells", F.array_position("header_cells", name).cast("int") - 1)
    return F.when(value != "", value)


def _other_cells() -> Column:
    """The cells under names that are no bar column, by name."""
    bound = F.array(*map(F.lit, (DATE, *PRICE_COLUMNS, VOLUME)))
    cells = F.transform("header_cells", lambda name, i: F.struct(name.alias("name"), F.get("cells", i).alias("cell"), i.alias("place")))
    other = F.filter(cells, lambda c: ~F.array_contains(bound, c["name"])
                     & (F.array_position("header_cells", c["name"]) == c["place"] + 1))
    return F.map_from_entries(F.transform(other, lambda c: F.struct(c["name"], F.when(c["cell"] != "", c["cell"]))))


def bind_bars(lines: DataFrame) -> DataFrame:
    """Bind the cells of good lines to bar columns by header name.

    Missing columns and empty cells are NULL, and so are cells that are no
    number; of header cells with the same text the first counts. Volume may be
    written like ``1234.0``. Cells under any other name stay as text in ``extra``,
    a map by name, so files of every layout go through one scan.
    """
    cols = {c: _cell(c).try_cast(BAR_TYPES[c]) for c in PRICE_COLUMNS}
    cols[VOLUME] = _cell(VOLUME).try_cast("decimal(38,6)").try_cast(BAR_TYPES[VOLUME])
    return lines.withColumns(cols | {EXTRA: _other_cells()})


def scan_landed(files: DataFrame) -> DataFrame:
    """All good lines of the given file versions as bars, tagged from their paths."""
    bars = bind_bars(good_lines(tag_paths(files).select(
        "file_path", "written_at", "content", "root", RUN_DATE, TICKER)))
    return bars.select("file_path", "written_at", "root", RUN_DATE, TICKER, "line_no", "line",
                       DATE, *PRICE_COLUMNS, VOLUME, EXTRA)


def ingest_landed(files: DataFrame) -> DataFrame:
    """Bars of each path's newest version, one row per (file_path, Date).

    Lines repeated exactly count once; when a date has several different good
    lines, the last one in file order is kept.
    """
    bars = scan_landed(newest_versions(files))
    return latest_per_key(bars, ("file_path", DATE), [F.col("line_no").desc()])


def duplicate_dates(files: DataFrame) -> DataFrame:
    """Dates found on two or more good lines of a path's newest version."""
    lines = good_lines(newest_versions(files))
    return (lines.groupBy("file_path", DATE)
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("line").alias("n_distinct"))
            .where(F.col("n_lines") >= 2))
