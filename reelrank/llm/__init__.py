"""Operators that clean, deduplicate, label and pack text for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to whole tables.  Nothing outside this package uses it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so executors need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
