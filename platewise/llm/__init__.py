"""Corpus preparation for language-model training: filtering, deduplication, mixing and tokenization.

Nothing else in the library imports this package. Operators read only the specified columns. Any columns an
operator adds overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
