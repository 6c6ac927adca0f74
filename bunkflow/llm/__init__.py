"""LLM training data preparation: crawl ingestion, filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. Each operator has its own module, which starts with a job that reads
tables from `source` and optionally writes Parquet to a new `target`. The operators themselves take DataFrames.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only its dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
