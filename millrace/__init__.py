"""Spark jobs for keyed event logs and related tables.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``streaming`` sinks and keyed state, and ``plans`` the jobs built from them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
