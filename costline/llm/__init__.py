"""Corpus preprocessing for language model training: filtering, deduplication and packing.

Every operator takes a table with ``doc_id`` and ``text`` and ignores columns it does not use,
regardless of their names. Null text is treated as empty, empty input produces empty output,
and rows with a null or duplicate ``doc_id`` are processed as ordinary documents.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
