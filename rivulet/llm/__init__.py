"""Preparation of language-model training data: cleaning, deduplication, mixing, packing and search."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so that executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
