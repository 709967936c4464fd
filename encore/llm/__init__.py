"""Preparation of text corpora for training language models.

Operators take and return Spark DataFrames and keep a general interface;
`queries` applies each to a whole `documents` table with production
settings. Functions of this package travel to the Python workers by value,
so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
