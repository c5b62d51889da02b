"""Text corpus preparation for language model training: extract, scan, filter, mix and shard.

Documents are rows with an integer ``doc_id`` and a ``text``. Each module implements one operator as
DataFrame transformations; :mod:`shoptrail.llm.queries` runs them on a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
