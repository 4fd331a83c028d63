"""Operators that prepare a text corpus for language model training. See ``corpus`` for shared conventions."""

import sys

from pyspark import cloudpickle

# Pickle the operators' array code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
