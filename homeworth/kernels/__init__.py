"""NumPy helpers that run inside Spark tasks.

They are pickled by value, so executors need NumPy and PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
