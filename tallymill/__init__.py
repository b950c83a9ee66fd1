"""Word counts, dimension joins and rating analytics over line-delimited files, on Apache Spark.

Package layers, from the bottom up: ``functions`` provides column expressions, ``sources`` handles storage I/O,
and ``operators`` and ``models`` provide DataFrame transformations. ``plans`` (reports on stored tables),
``jobs`` (batch file processing) and ``streaming`` (incrementally updated tables) build on those layers.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so that its code ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
