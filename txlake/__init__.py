"""Bulk RNA sequencing analytics on Spark, for all samples of all projects at once."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle the few helpers that run in Python workers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
