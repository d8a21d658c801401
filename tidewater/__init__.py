"""tidewater: Spark-native jobs for statistical tables, economic time series and supervised learning.

The package turns raw landed inputs (sheet exports, cross-tab exports, JSON feeds, wide monthly
panels, labelled measurement tables) into tidy panels, downturn summaries, statistical tests,
model fits and chart-ready aggregates.  Every job is a DataFrame plan that runs on the cluster;
the driver only ever holds model-sized values (bounds, weights, a small Hessian).

Layout:
    sources/    readers for the landed tables and text formats
    functions/  Column-level helpers (hashing, rounding, period parsing, t distribution)
    operators/  reusable DataFrame -> DataFrame operators (downturns, fills, bins, k-NN, models)
    plans/      the named jobs, one function of (spark, root) per job
    streaming/  Structured Streaming landing of feed documents
"""

__all__ = ["session"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions defined in this package (pandas UDFs, grouped-map functions) are shipped to
# executors by value, so the package need not be installed on the cluster's workers.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
