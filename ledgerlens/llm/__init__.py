"""Operators that prepare text, web pages, vectors and chats for training language models.

Nothing else in the library imports this subpackage. Each module holds one
operator with a general interface, and a ``NAME_job(spark, base_dir)`` that
applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# functions travel to the executors with the job, so workers need no installed copy of the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
