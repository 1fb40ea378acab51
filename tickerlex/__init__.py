"""Word counts, inverted indexes and text analytics for unsegmented stock news, built on Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the NumPy helpers used in tasks are serialized with them and executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
