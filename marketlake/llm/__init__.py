"""Preparing text corpora for language-model training: de-duplication, filtering, mixing and packing.

Every operator takes DataFrames and column names and returns a DataFrame; the
functions in ``queries`` apply them to whole tables.  A null text counts as the
empty text everywhere.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job that uses them,
# so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
