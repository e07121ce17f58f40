"""Operators that turn a text corpus into training data for language models.

All operators share the same input contract for the documents table:

- ``doc_id`` is the primary key. Rows with a null key are dropped. Rows with the same key are deduplicated,
  keeping the one with the lexicographically greatest text.
- Null text is treated as an empty string. Texts are never truncated.
- Extra columns are ignored regardless of name, and filters pass them through unchanged.
- An empty input produces an empty result with the usual schema.
- The table may be scanned more than once, so it must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
