"""Operators that turn a raw text corpus into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are never split. A task holds a few megabytes of text at a time, or a single text if that is larger.
- Every input row gets a result, even if it is a duplicate or its ``doc_id`` is null. Duplicates get equal results.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, so their names can't collide. Filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
