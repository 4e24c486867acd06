"""The NumPy steps that tasks apply to one bounded batch of documents, keys or vectors.

They travel with the task, so executors need NumPy and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
