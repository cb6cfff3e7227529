"""Text corpus preparation for language-model training: filtering, deduplication, archives and tokenization.

Spark handles partitioning and shuffles; within a task, NumPy and Arrow process texts in vectorized batches.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
