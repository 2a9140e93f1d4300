"""Futures bar store and strategy analytics on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so the few Python helpers that run inside tasks are serialized with
# their closures, and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
