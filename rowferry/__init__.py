"""Migrate business records between systems with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that task code ships with the tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
