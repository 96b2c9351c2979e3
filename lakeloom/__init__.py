"""Lakeloom: warehouse, change data capture, forecasting and document search jobs on plain PySpark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers used in Python tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
