"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column, and read no
other columns unless documented. Null text is treated as empty. Cross-document operators use
`doc_id` as the key: rows with a null ID are dropped, and rows that share an ID are deduplicated,
keeping the lexicographically smallest text. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
