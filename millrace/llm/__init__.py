"""LLM training data preparation: text identification, cleaning, scoring, search, formatting and mixing.

Operators look up input columns by name, such as `doc_id` and `text`. Reporting operators select these columns first,
while filtering and rewriting operators pass all others through, so extra columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
