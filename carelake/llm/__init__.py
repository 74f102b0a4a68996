"""Operators that prepare text, chat and embedding tables for training language models.

Functions of this package travel to the executors inside the jobs that use them, so only
the machine that starts a job needs the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
