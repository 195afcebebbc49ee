"""Text corpus preparation for LLM training: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this package. Code that runs inside tasks is pickled by
value, so executors need only the third-party libraries. Broadcast variables are not pickled that
way, so they must contain only plain containers and arrays.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
