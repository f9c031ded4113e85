"""Training data preparation for language models: filtering, deduplication, mixing, packing and archiving.

Each module implements all or part of one DataFrame operator, and ``queries`` applies the operators to a folder
of tables. Operators read only the columns they reference by name, so extra columns do not affect them.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that Python functions ship with their tasks and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
