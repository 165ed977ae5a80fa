"""Operators that prepare documents as training data for language models.

The functions that run inside Python workers are shipped with their tasks, so
the workers need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
