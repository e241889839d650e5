"""shopflow: retail catalog, order and checkout data jobs on Apache Spark.

The package turns the data work of an online shop into DataFrame jobs:
feed import with per-row reject reasons, a versioned catalog with soft
deletes, search and paging, checkout that never oversells and never
charges a key twice, and an event outbox.  Every job reads Parquet tables
and returns DataFrames; the streaming variants run the same jobs per
micro-batch.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run inside tasks (the ordered folds) are shipped to
# the executors by value, so workers need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
