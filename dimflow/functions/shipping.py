"""Send worker-side helpers to the executors with the functions that use them.

Functions that run in Python workers (the record decoder, the stateful join
steps) are pickled by value, so executors need not have this package
installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
