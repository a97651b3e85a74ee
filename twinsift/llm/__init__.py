"""Text corpus preparation for LLM training: archives, filtering, deduplication, mixing and tokenization.

Spark partitions and shuffles the rows; within a task, numpy processes whole Arrow batches. This package is pickled
by value and shipped with the tasks, so executors need numpy and pyarrow but do not need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
