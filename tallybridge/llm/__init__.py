"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

Documents are rows with an integer `doc_id` column and a `text` column. Unless an operator says otherwise, null
text is treated as empty, extra columns pass through regardless of name, and an input column with the same name
as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

from tallybridge import errors

# Pickle this package by value so it ships with task closures and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
