"""Operators that prepare text corpora for training language models."""

import poiscope
from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need not have this package.
cloudpickle.register_pickle_by_value(poiscope)
