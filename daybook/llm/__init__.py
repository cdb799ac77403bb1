"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Spark handles partitioning, shuffles and joins, while NumPy
processes bounded-size batches within each task. Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
