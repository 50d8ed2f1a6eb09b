"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it.

Operators take a DataFrame of documents with an integer id, a text column and any other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
