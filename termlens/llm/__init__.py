"""Operators for preparing a document corpus as language model training data.

Unless documented otherwise, an operator returns every input row with its output columns added.
Input columns with the same names are overwritten, and all others pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
