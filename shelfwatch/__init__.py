"""Turn saved bestseller pages into a Bronze, Silver and Gold lake, and analyse its history."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the executor-side Python helpers by value, so the package only has to be importable
# where the job is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
