"""Spark-native operators for the life cycle of a churn classifier.

The package is organised by role:

- ``sources``: declared-schema readers and writers for the subscription tables.
- ``functions``: column expressions and shared distributed kernels
  (frequency tables, exact running totals, exact quantiles, seeded hashing).
- ``operators``: DataFrame-in, DataFrame-out building blocks (cleaning,
  validation, profiling, features, splits, evaluation, drift, monitoring,
  alerts, registry and trial queries).
- ``plans``: jobs that read the tables under a root folder and compose the
  operators into the reports and pipelines a data team runs.
- ``streaming``: Structured Streaming versions of ingest, scoring, drift,
  performance, rate limiting and alert state.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions shipped to Python workers (vectorised UDFs, partition scans) are
# serialised by value, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
