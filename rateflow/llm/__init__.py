"""Operators that turn a table of documents into training data for language models.

A document table has an integer ``doc_id`` and a string ``text``. Both are nullable and duplicate rows are allowed.
Other columns are ignored or passed through. A column added by an operator overwrites any column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with the tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
