"""Prepare a text corpus for training language models: extract, score, scan, deduplicate, mix and shard it.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
