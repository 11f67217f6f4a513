"""Table lineage and pipeline-configuration analytics on Spark.

``lineage``, ``configs``, ``governance`` and ``streaming`` define jobs as DataFrame transformations.
``plans`` wires each job to a directory of input tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
