"""Prepare a text corpus for language model training: filter, deduplicate, mix and pack.

All operators handle text the same way: nulls are treated as empty strings, invalid UTF-8 bytes are
replaced with U+FFFD, and offsets are in code points with an exclusive end. Columns added by an
operator replace input columns of the same name, and all other columns pass through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
