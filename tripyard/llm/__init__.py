"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
returns its input rows with additional columns. An output column replaces any input column of the
same name; all other columns pass through unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
