"""Prepare text corpora for language-model training: filtering, deduplication and encoding.

Nothing else in starcheck imports this package, so it can be left out of an installation.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship its code with tasks. Executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
