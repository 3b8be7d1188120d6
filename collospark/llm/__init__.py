"""Operations for preparing the training text of language models.

Functions that run inside Python workers are shipped to them by value, so
executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
