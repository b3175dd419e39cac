"""Operators that prepare a text corpus for language model training.

Each operator takes and returns DataFrames; ``jobs`` applies them to the datasets in a directory.
All operators follow these conventions:

- A *word* is a run of characters other than ASCII whitespace. Null text is treated as empty.
- Texts are processed in full, regardless of length. Empty input produces an empty result.
- Other columns pass through unchanged, unless the operator overwrites one with an output column of
  the same name.
- Randomness is derived from row hashes, so task retries are deterministic.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
