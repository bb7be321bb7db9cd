"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its functions are pickled by value with each
task, so executors need its third-party dependencies but not the library itself.

Operators that aggregate over the whole corpus read their input more than once. Pass them a
materialized table or a deterministic plan.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
