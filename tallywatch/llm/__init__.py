"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions; see each docstring for operator-specific edge cases.

- Documents have an integer ``doc_id`` and a ``text``. Null text is treated as empty, and text is
  never truncated.
- Ids should be unique, but this is not required. A row is identified by its id and text together,
  so rows with a null or duplicate id are processed normally.
- Other input columns never collide with an operator's intermediate columns. An output column
  replaces any input column with the same name.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
