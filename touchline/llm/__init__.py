"""Preparation of language-model training text: scoring, deduplication, mixing and packing.

Every operator takes and returns DataFrames.  Code that runs inside tasks is
shipped with the task, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
