"""Incremental ingestion of zipped table extracts into partitioned Parquet tables, on Spark."""

import sys

from pyspark import cloudpickle

from feedwharf.run import Lake, Run

__all__ = ["Lake", "Run"]
__version__ = "0.1.0"

# Pickle the helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
