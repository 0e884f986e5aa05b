"""Operators that prepare text for training language models, and the queries that run them.

Each module holds one operator with its own interface; ``queries`` applies them to stored
tables. Python code that runs in tasks is shipped with them, so executors need no installed
copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
