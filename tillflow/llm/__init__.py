"""Operators that prepare text corpora and embeddings for training language models."""

import sys

from pyspark import cloudpickle

# Ship this package's functions with each job, so executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
