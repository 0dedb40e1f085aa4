"""Load, refine, maintain and analyse daily market quotes with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
