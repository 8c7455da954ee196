"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Reporting operators read only their
documented input columns and return only their own output columns, so extra columns cannot cause name collisions.
Operators that filter or rewrite documents pass all other columns through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
