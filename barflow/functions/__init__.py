"""Column expressions shared by the operators."""

from barflow.functions.dates import parse_date_text, run_label, utc_date, utc_midnight_micros
from barflow.functions.numeric import finite_or_null, is_finite

__all__ = ["finite_or_null", "is_finite", "parse_date_text", "run_label", "utc_date",
           "utc_midnight_micros"]
