"""Text corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Per-document operators are column expressions, so they compose with other columns and return one value per row,
including duplicate rows. Cross-row operators take a DataFrame, read only the columns they name, and keep their
intermediate columns separate from the caller's.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
