"""barflow: a Spark-native engine for daily market price bars.

The library turns a provider feed of daily open/high/low/close/volume bar
versions into per-ticker features (gap fills, daily return, rolling mean,
recursive EMA and an SMA-versus-EMA signal), keeps dated extract snapshots,
reads landed per-ticker CSV files, and builds reports on top of them.

Everything is a function from DataFrames to DataFrames, so the work is planned
by Catalyst and runs wherever the Spark session runs.

Layout:

* ``sources``   -- reading the feed, requests, landed CSV text and CSV folders.
* ``functions`` -- column expressions (dates, finite checks) and small helpers.
* ``operators`` -- DataFrame -> DataFrame building blocks (fills, indicators,
                   as-of lookups, snapshots, validation rules).
* ``plans``     -- end-to-end jobs that read the tables and return results.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside pandas UDFs are shipped by value,
# so executors need only pyspark, pandas and numpy, not an install of barflow.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
