"""Operators that prepare text and vector collections for model training.

Functions that run inside Python workers are sent to them by value, so executors
need numpy and pyarrow but not an installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
