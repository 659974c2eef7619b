"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a string `text`. Each operator reads only the columns it
specifies, so extra columns never affect its result, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
