"""Preparation of text corpora for language-model training, one operator per module.

``jobs`` holds the runnable jobs, which take ``(spark, folder of tables)``.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with their tasks, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
