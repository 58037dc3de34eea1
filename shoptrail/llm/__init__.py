"""Text corpus preparation for language model training: filtering, deduplication and tokenization.

Nothing else in the library depends on this package. Its operators take DataFrames, read only their
documented columns, and ignore or pass through all others, regardless of name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
