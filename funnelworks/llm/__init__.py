"""Operators that prepare large text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions by value, so executors needn't have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
