"""Text corpus preparation for language-model training: cleaning, deduplication, mixing, tokenization and sharding.

Operators take and return DataFrames; ``jobs`` runs them on a directory of tables. Unless documented otherwise:

- null text is treated as empty, and texts are processed without truncation;
- empty input produces an empty result with the usual schema;
- extra input columns are passed through, but a result column replaces any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
