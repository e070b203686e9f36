"""Tillmark: brand analytics over household purchase records, on Apache Spark.

``operators`` and ``models`` provide DataFrame transformations, ``streaming`` updates the same
results incrementally, ``sources`` reads and writes tables, and ``plans`` composes them into jobs
and reports that take a SparkSession and an input directory.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
