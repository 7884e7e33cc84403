"""Operators that prepare a text corpus for training a language model.

They read `doc_id` (an integer) and `text`, or `page_id`, `url` and `html`. Other columns never affect the results,
regardless of their names. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
