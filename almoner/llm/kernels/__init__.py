"""Python kernels that run on executors and process Arrow batches of bounded size.

They are pickled by value, so they must not import anything from the library except other kernels.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
