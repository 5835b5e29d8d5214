"""Area-level risk analytics on Spark: point-in-polygon joins, features, models and reports."""

import sys

from pyspark import cloudpickle

# Serialize the few functions that run in Python workers by value, so the package does
# not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
