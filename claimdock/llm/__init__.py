"""Prepare text corpora for language model training: filtering, deduplication and packing.

Nothing else in the library imports this subpackage. Its task functions are pickled by value, so
executors need NumPy, PyArrow and the ``llm`` extra's dependencies, but not this package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
