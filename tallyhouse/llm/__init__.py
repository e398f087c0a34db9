"""LLM training data preparation: filtering, deduplication, mixing and tokenization.

Every operator takes and returns DataFrames. ``queries`` runs each on a directory of input tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
