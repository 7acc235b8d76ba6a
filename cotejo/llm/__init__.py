"""Operators that prepare a text corpus for training language models.

Text operators take a DataFrame with an integer ``doc_id`` and a string ``text`` and read no other column, so other
columns may have any name. Null text is treated as empty, and an empty table produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
