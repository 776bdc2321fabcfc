"""Sending worker-side Python code to executors with the task itself.

Functions that run inside ``mapInPandas`` are pickled by reference to their module
by default, which needs the module installed on every executor. Registering the
module for pickling by value ships its code with each task instead, so the library
works from a notebook or a plain checkout as well as from an installed package.
"""

from __future__ import annotations

import sys
from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType | str) -> None:
    """Pickle ``module``'s functions and classes by value when tasks are sent."""
    mod = sys.modules[module] if isinstance(module, str) else module
    if mod.__name__ not in ("__main__", "builtins"):
        cloudpickle.register_pickle_by_value(mod)
