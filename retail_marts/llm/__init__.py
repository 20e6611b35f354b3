"""Training-data preparation: quality, privacy, near-duplicates, mixing, tokens, vectors, pages.

``queries`` holds one function of ``(spark, folder)`` per job; every other
module holds one operator that takes and returns DataFrames. The functions
that run inside tasks travel to the executors by value, so a cluster needs
this package on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
