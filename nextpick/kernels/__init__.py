"""NumPy routines that run on Arrow batches inside Spark tasks.

They import nothing from the rest of the package and are pickled by value, so executors need
NumPy and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
