"""Operators that turn a text corpus into training data for language models.

Documents are DataFrames with a bigint `doc_id` column and a `text` column. Spark handles
partitioning and shuffles; NumPy and Arrow do the computation within each task.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
