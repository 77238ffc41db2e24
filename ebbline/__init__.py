"""Internal bar strength (IBS) signals, backtests and trade analytics on Spark."""

import sys

from pyspark import cloudpickle

from ebbline.settings import DateRange, Rule

__all__ = ["DateRange", "Rule"]

# Pickle the few executor-side functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
