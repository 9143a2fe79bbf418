"""Operators that prepare text and vectors for training language models.

Each module holds one operator; ``queries`` applies them to the stored tables.
Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions are sent to executors with their code, so the library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
