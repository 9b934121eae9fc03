"""Operators that prepare text for language-model training, each on whole Spark tables.

Functions of this package that run in Spark's Python workers are sent along
with the job, so executors need numpy, pandas, pyarrow, xxhash and
pyahocorasick, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
