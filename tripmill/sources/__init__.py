"""I/O for upload directories, the landing zone, Parquet files with schema drift and published tables."""

import sys

from pyspark import cloudpickle

# This package's file helpers run inside tasks. Pickle them by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
