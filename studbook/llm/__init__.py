"""Operators that prepare text and embeddings for training language models.

They share three conventions. Documents have an integer ``doc_id`` and a ``text`` column, and
embeddings have an integer ``vec_id`` and an ``embedding`` column. Empty input produces an empty
result with the usual schema. Extra columns are passed through or ignored, and are overwritten if
they share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
