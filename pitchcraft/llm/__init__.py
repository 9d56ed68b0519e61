"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface and, at its end, the job
of the same name that applies the operator to a folder of tables.
"""

from pyspark import cloudpickle

import pitchcraft

# The operators' Python functions travel with the tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(pitchcraft)
