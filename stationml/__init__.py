"""Clean hourly weather-station reports and model their temperature on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task-side helpers by value, so executors need NumPy and PyArrow but do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
