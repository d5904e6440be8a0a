"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator with its own interface (DataFrames or columns in,
DataFrames or columns out) and the job that applies it to a whole table.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their tasks, so workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
