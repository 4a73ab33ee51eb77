"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer `doc_id` and a string `text`. Both
columns may contain duplicates or nulls; each operator documents how it handles those rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
