"""Spark jobs that ingest, explore, cluster and model station-to-station bike trips."""

import sys

from pyspark import cloudpickle

# Pickle by value so the helpers used inside tasks are serialized with them and executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
