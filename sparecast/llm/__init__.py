"""Text corpus preparation for language model training: filtering, deduplication, scoring, search and tokenization.

The planning library does not depend on this package. README.md in this folder describes the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value with each task, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
