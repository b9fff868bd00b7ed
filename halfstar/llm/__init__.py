"""Text preprocessing for language-model training: filtering, deduplication, scoring and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, they follow these conventions:

- Null text is treated as empty. Texts of any length are processed without truncation.
- Every row is a separate document, even if its ``doc_id`` is null or duplicated. When the smallest
  id is kept, null ids sort last.
- Empty input gives an empty result with the usual schema.
- Other columns may have any name. Filters pass them through unchanged, and an operator that adds a
  column overwrites any existing column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
