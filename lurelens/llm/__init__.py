"""Operators that prepare text collections for language-model training.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and one job ``job(spark, tables_dir) -> DataFrame`` that applies
it to the ``documents``, ``pages`` or ``conversations`` table of a folder.

Functions run inside Arrow batches are shipped to executors by value, so the
package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
