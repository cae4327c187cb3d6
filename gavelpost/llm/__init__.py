"""Operators that prepare a text corpus and its embeddings for training a language model.

Documents are rows with ``doc_id`` and ``text``; embeddings are rows with ``vec_id`` and
``embedding``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
