"""Detect anomalous lines in logs and short messages with Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package's Arrow functions by value so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
