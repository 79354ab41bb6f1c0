"""Operators that prepare text, web pages and embeddings for language model training."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
