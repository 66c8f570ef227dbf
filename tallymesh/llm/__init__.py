"""Operators that prepare a text corpus for training language models.

They take DataFrames with a 64-bit ``doc_id`` and a ``text`` column. See ``queries`` for examples.
"""

import sys

from pyspark import cloudpickle

from tallymesh import arguments

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(arguments)
