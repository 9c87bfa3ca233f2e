"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Document operators take a DataFrame with
`doc_id` and `text` columns, and follow these conventions:

- Null text is treated as an empty string. A null `doc_id` is treated like any other ID.
- Each input row is evaluated on its own text, even if rows or IDs are duplicated.
- Other columns are ignored, regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
- Text is never truncated, regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
