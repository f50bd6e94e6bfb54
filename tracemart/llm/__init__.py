"""Operators that prepare text for training language models.

They take *documents*: a DataFrame with an integer ``doc_id`` and a ``text``; some also need ``lang`` or ``source``.
Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Rows that share a ``doc_id`` are treated as duplicates of one document. Each produces an output row.
- Extra columns are ignored regardless of their names, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
