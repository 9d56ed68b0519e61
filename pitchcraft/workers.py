"""Making the package's Python code available to executor Python workers.

Python table functions and data sources run in worker processes.  When the
package is installed on every node (or shipped with ``--py-files``), workers
import it; otherwise :func:`ship_package` has the package's classes and
functions pickled by value with the tasks, so nothing needs installing.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import pitchcraft


def ship_package(spark: SparkSession) -> None:
    """Pickle this package by value in tasks unless workers are told to import it."""
    if spark.conf.get("spark.pitchcraft.importOnWorkers", "false") == "true":
        return
    cloudpickle.register_pickle_by_value(pitchcraft)
