"""Spark batch and streaming jobs for daily features and fatigue scores from wearable data."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so the package
# doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
