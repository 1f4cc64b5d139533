"""Operators that prepare text collections for language-model training."""

import sys

from pyspark import cloudpickle

# Spark sends the code of this package's task functions along with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
