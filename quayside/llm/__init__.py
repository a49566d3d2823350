"""Operators that prepare a text corpus for training language models.

Each operator reads only its documented columns, so other input columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
