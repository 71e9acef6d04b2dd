"""Operators for preparing large text corpora: cleaning, de-duplication, mixing, packing and search."""

import sys

from pyspark import cloudpickle

# Functions of this subpackage travel with the tasks that use them, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
