"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle the functions that tasks call by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
