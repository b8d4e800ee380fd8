"""Text corpus preparation for LLM training. Nothing else in the library depends on this package.

Task code is pickled by value, so the library does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
