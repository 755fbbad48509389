"""Operators that prepare a text corpus for training a language model.

All operators take documents with `doc_id` and `text` columns and handle edge cases the same way:

- Null text is treated as empty, and text is never truncated.
- Every input row gets a result, including duplicate rows and rows with a null `doc_id`.
- An empty input produces an empty result with the usual schema.
- Extra columns are allowed. Any that share a name with an output column are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
