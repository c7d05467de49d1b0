"""Preparation of training text: deduplication, filtering, extraction and packing.

Every operator takes DataFrames plus column names and returns a DataFrame.
``fleetlake.llm.jobs`` applies them to the tables of one folder.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions by value: executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
