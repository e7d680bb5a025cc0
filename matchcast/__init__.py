"""Match analytics and forecasting on Spark.

Every operator is a function from DataFrames to a DataFrame, so the same code runs for one
league or thousands of them. ``matchcast.catalog`` wires the operators to stored tables.

Functions that run on executors (grouped pandas stages) are pickled by value, so executors
need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
