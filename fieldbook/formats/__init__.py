"""Detect and preserve record boundaries in files where Spark's built-in data sources cannot.

These routines run inside tasks and only split or concatenate bytes; Spark parses and serializes
the values. They import nothing from the rest of the package and are pickled by value with tasks.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
