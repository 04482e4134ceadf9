"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and packing.

Operators take a DataFrame with an integer `doc_id` and a `text` column. `queries` applies each to a folder of tables.
Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
