"""Operators that prepare text, chats, pages and vectors as training data for language models.

Functions that run in Python workers are shipped by value, so workers need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
