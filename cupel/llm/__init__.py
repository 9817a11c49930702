"""Operators that prepare a text corpus for training language models.

Input documents need an integer ``doc_id`` and a ``text`` column. Operators that return documents
preserve all other columns, but an added column overwrites an existing one with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that tasks include the code they need and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
