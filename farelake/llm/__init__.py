"""Operators that prepare a text corpus for training language models.

They take `docs`, a DataFrame with an integer `doc_id` column and a `text` column. Other columns, regardless of
name, are ignored by reporting operators and passed through unchanged by operators that filter or rewrite.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
