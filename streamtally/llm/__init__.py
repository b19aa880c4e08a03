"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents (an id, a text and any
further columns). Functions that run inside Python workers travel to the
executors by value, so a cluster needs numpy, pyarrow and the tokenizer
libraries installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
