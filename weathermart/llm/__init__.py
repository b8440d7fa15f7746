"""Operators that turn a text corpus into training data. No other package here depends on them.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Reports have their own schema and one row per input row, including duplicates and null IDs.
- Filters preserve the input columns, regardless of their names.
- Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
