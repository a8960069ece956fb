"""NumPy text-processing kernels that run on Arrow batches inside Spark tasks.

Kernels are pickled by value, so executors need NumPy, PyArrow, ``regex`` and ``xxhash``, but not
this library. Task memory is bounded by a slice of a few megabytes or by the task's longest text.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
