"""Text corpus preparation for language model training: extract, filter, deduplicate, mix and pack.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated as empty.
Extra input columns may have any name: they are ignored, or passed through when full rows are returned.
"""

import sys

from pyspark import cloudpickle

# Pickle the task helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
