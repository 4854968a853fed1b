"""Ship NumPy kernels used inside Python UDFs to executors by value.

A kernel defined in this package is normally pickled by reference, which
only works where the package is installed. Registering the defining module
with cloudpickle makes Spark send the functions' code with the UDF, so the
jobs also run on executors that have NumPy and pandas but not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value from now on."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
