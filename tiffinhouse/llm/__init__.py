"""Text corpus preprocessing for language model training: extract, filter, deduplicate, tokenise.

Operators take a DataFrame with the columns `doc_id` (bigint) and `text`. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Each input row produces one output row, including duplicate rows and rows with a null or
  non-unique `doc_id`. An empty input produces an empty result.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

from pyspark import cloudpickle

import tiffinhouse

# Pickle by value so executors can run these modules and their helpers without installing the package.
cloudpickle.register_pickle_by_value(tiffinhouse)
