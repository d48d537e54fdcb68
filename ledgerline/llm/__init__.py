"""Operators that prepare text for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Spark tasks travel with the job, so executors need
# no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
