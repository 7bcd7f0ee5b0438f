"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Operators named
`with_...` return every input row with result columns added. Other columns pass through unchanged
unless their name matches a result column, in which case they are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
