"""Operators that turn a raw text corpus into training data for language models.

Functions that run inside Spark tasks are sent by value, so executors need only
the third-party packages and no copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
