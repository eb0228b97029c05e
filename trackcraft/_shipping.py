"""Ship executor-side Python by value.

Functions that run inside Spark tasks (vectorised UDFs and partition
writers) are pickled with the modules that define them, so executors need
no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
