"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators read the columns `doc_id` and `text`, and follow these conventions:

- Words are delimited by ASCII whitespace. Null text is treated as an empty string.
- Texts are never truncated. Empty input produces an empty result.
- Other columns are ignored or passed through, regardless of their names.
- Row-wise operators return a result for every row, even if its id is null or duplicated.
  Operators that compare documents require ids, and follow `corpus.deduplicate_by_id`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
