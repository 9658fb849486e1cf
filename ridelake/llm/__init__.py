"""Operators that prepare text corpora for training language models.

Their task code travels to the executors with each job, so an executor needs
numpy and pyarrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
