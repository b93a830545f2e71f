"""Operators that prepare a text corpus for training language models.

The Python code these modules run on executors is pickled by value, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
