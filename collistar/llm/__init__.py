"""Operators that prepare web-scale text for training language models.

Every operator takes DataFrames and returns one. Work inside a task runs on
whole Arrow batches; Spark deals out, shuffles and joins everything else. The
package is sent to the Python workers by value, so that they need not have it
installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
