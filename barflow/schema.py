"""Column names, name templates and type casts shared by every job.

Bar results use the column names of the extract's CSV files: Ticker, Date,
Open, High, Low, Close, Adj Close and Volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

TICKER = "Ticker"
DATE = "Date"
OPEN, HIGH, LOW, CLOSE, ADJ_CLOSE, VOLUME = "Open", "High", "Low", "Close", "Adj Close", "Volume"

#: Price columns filled forward; Volume is filled backward.
PRICE_COLUMNS = (OPEN, HIGH, LOW, CLOSE, ADJ_CLOSE)
BAR_COLUMNS = (DATE, TICKER, OPEN, HIGH, LOW, CLOSE, ADJ_CLOSE, VOLUME)
KEYS = (TICKER, DATE)

DAILY_RETURN = "DailyReturn"
CROSSOVER = "Crossover"

#: Typed columns of a bar; any other column passes through untouched.
BAR_TYPES = {
    DATE: T.DateType(),
    TICKER: T.StringType(),
    OPEN: T.DoubleType(),
    HIGH: T.DoubleType(),
    LOW: T.DoubleType(),
    CLOSE: T.DoubleType(),
    ADJ_CLOSE: T.DoubleType(),
    VOLUME: T.LongType(),
}

DEFAULT_WINDOW = 30
DEFAULT_SPAN = 14


def roll_avg_name(window: int | str) -> str:
    """Name of the rolling-mean column for a window of ``window`` rows; ``RollAvg`` when each series has its own."""
    return "RollAvg" if isinstance(window, str) else f"RollAvg{window}Days"


def ema_name(span: int | str) -> str:
    """Name of the EMA column for span ``span``; ``EMA`` when each series has its own."""
    return "EMA" if isinstance(span, str) else f"EMA{span}"


def check_window(window: int | str, span: int | str) -> None:
    """Raise ValueError for a number below 1. Names of columns pass: their values are not read here."""
    if not isinstance(window, str) and int(window) < 1:
        raise ValueError(f"rolling window must be at least 1, got {window}")
    if not isinstance(span, str) and int(span) < 1:
        raise ValueError(f"EMA span must be at least 1, got {span}")


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ValueError when a required column is missing."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")


def cast_bars(df: DataFrame) -> DataFrame:
    """Cast the known bar columns by name and keep every other column as is."""
    return df.select([
        F.col(f"`{c}`").cast(BAR_TYPES[c]).alias(c) if c in BAR_TYPES else F.col(f"`{c}`")
        for c in df.columns
    ])


def key_panel(df: DataFrame) -> DataFrame:
    """Put the (Date, Ticker) key first, then the other columns in their order."""
    require_columns(df, DATE, TICKER)
    rest = [c for c in df.columns if c not in (DATE, TICKER)]
    return df.select(DATE, TICKER, *[F.col(f"`{c}`") for c in rest])
