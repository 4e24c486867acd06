"""NumPy kernels that tasks apply to one block of rows at a time.

Spark handles partitioning, shuffling and aggregation. The kernels are pickled by value with each
task, so executors need NumPy and PyArrow installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
