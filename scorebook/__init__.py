"""Ingest, repair, publish and analyse ball-by-ball cricket data with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few Python helpers used in tasks are serialized with the task, and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
