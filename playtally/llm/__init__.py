"""Text preprocessing for language model training: filtering, deduplication, scoring, mixing and storage.

Operators take a ``documents`` DataFrame with an integer ``doc_id`` and a ``text`` column. Some evaluate their
input more than once, so it must be deterministic, such as a stored table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need third-party dependencies such as NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
