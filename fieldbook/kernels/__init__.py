"""Kernels for inherently sequential steps, run inside Spark tasks.

Spark partitions, sorts and bounds their input. They import nothing from the rest of the package
and are pickled by value, so executors need only numpy, pandas and pyarrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
