"""Text corpus preprocessing for language-model training.

Unless documented otherwise, operators take *documents*: a DataFrame with an integer ``doc_id`` and a
string ``text``, both nullable. Operators that return documents pass all other columns through, regardless
of name, except that output columns overwrite input columns of the same name. Operators that return a
report ignore other columns. Empty input produces empty output.

Operators scan their input more than once, and recompute it if an executor is lost, so pass a stored table
or stage a computed input first. Intermediate results are written to ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
