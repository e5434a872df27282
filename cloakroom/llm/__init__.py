"""Text corpus preparation for language model training.

Nothing else in the library depends on this package. `queries` applies each operator to the tables
in a data directory; see this package's README.md for details.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
