"""Preparation of text corpora for training language models.

Each module holds one operator over a DataFrame of documents, conversations or
vectors.  Functions that run inside Spark's Python workers are shipped with the
job, so executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
