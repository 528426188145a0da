"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions by value, so executors need numpy and
# pyarrow but no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
