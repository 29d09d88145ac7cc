"""Preparing text corpora for language-model training: filters, duplicates, archives, shards and tokens."""

import sys

from pyspark import cloudpickle

# Functions that Spark sends to its Python workers carry their code along, so the
# workers need numpy and pyarrow but no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
