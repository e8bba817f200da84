"""Corpus preparation for language-model training: filtering, deduplication, scoring, tokenisation and sharding.

Operators take DataFrames and column names. Unless documented otherwise, each returns one row per input
row, preserving the input columns and adding its output columns. An existing column of the same name is replaced.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
