"""Text corpus preparation for language model training: filtering, deduplication, scoring, search and archives.

Nothing else in the library depends on this package. See ``README.md`` in this directory for the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need numpy, pyarrow and xxhash installed, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
