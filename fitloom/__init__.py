"""Data preparation, clustering and classification of vectors and images on Apache Spark.

``functions`` build column expressions, ``operators`` transform DataFrames or fit models, ``sources`` handle I/O,
and ``plans`` and ``streaming`` compose these into jobs that run on a directory of input tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value, so executors need NumPy and PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
