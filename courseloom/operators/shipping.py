"""Serialization helpers for running this package's NumPy code on executors."""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

Batches = Iterator[pa.RecordBatch]


def register_pickle_by_value(module_name: str) -> None:
    """Register a module so that its functions are pickled by value with the tasks that use them.

    Executors then need only NumPy and Arrow, not an installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


# Register this module too, since pickling a whole module includes its import of this function.
register_pickle_by_value(__name__)
