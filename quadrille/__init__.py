"""Word count, PageRank, anomaly detection and recommendations on Spark DataFrames."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy kernels by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
