"""Python kernels that run on executors and process Arrow batches of bounded size.

They are pickled by value so that the package need not be installed on the executors. They must
therefore not import any other part of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
