"""Text corpus preprocessing for language model training.

Operators take DataFrames of documents, with an integer ``doc_id`` and a ``text``. Null text is
treated as empty. IDs may be null or repeated; rows with the same ID and text are duplicates of
one document. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize functions with the tasks that use them, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
