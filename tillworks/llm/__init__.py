"""Text preprocessing for LLM training: filtering, deduplication, mixing and packing.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Unless documented
otherwise, they return the input rows with added columns, overwriting columns of the same name and
passing all others through. The rest of the library doesn't depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
