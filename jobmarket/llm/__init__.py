"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames; ``queries`` applies them to the
tables of one folder.  Nothing else in the package imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
