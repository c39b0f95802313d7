"""Prepare language model training data from raw text.

Nothing else in the library imports this package. Row-level operators add their results as columns,
overwrite columns of the same name, and leave all other columns and rows unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
