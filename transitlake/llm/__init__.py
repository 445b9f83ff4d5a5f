"""Operators for preparing language-model training text, each in its own module.

Functions of this package travel to the executors with the tasks that call them, so
the cluster need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
