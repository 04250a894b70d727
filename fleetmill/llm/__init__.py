"""Operators that prepare a text corpus for training a language model.

Each operator reads only the columns it needs, usually ``doc_id`` and ``text``, so extra columns do not affect it.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
