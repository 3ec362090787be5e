"""Preparing text corpora for language-model training: quality and toxicity
filters, near-duplicate and repeated-passage removal, benchmark
decontamination, personal data and secret scans, and source mixing.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them
to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with each job, so a cluster needs no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
