"""LLM training data preparation for text, web pages, chat logs and embeddings.

Nothing else in the library imports this subpackage. End-to-end jobs are in :mod:`swipewatch.llm.jobs`.

There are two kinds of operator. Row-level operators return a ``Column``, so they preserve every row and cannot
cause column name collisions. The others take a DataFrame, read only the columns they reference and return a
new DataFrame.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
