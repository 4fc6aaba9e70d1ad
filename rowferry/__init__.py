"""Incremental table replication on PySpark: table -> CSV files -> JSON messages -> keyed table."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
