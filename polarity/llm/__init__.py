"""Operators that turn a raw text corpus into training data for language models."""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Tasks bring the code they run with them, so executors need no copy of this package.
register_pickle_by_value(sys.modules[__name__])
