"""Analytics and prediction for panel data: tables with one row per entity and period."""

import sys

from pyspark import cloudpickle

from panelspark.spec import PanelSpec

__all__ = ["PanelSpec"]
__version__ = "0.1.0"

# Pickle by value so that the NumPy helpers are serialized with the tasks that use them and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
