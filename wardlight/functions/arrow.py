"""Helpers for the few steps that process Arrow batches with NumPy on executors."""

import gc
import os
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Code pickled by value is reloaded for every task, so per-worker state is stored in an environment variable.
_FROZEN_MODULES_ENV_VAR = "WARDLIGHT_FROZEN_MODULES"


def register_modules_by_value(*module_names: str) -> None:
    """Register modules for pickling by value, so they don't need to be installed on executors."""
    for name in (__name__, *module_names):
        cloudpickle.register_pickle_by_value(sys.modules[name])


def gc_freeze_libraries() -> None:
    """Exclude this worker's loaded libraries from garbage collection, unless they are already frozen.

    Workers run garbage collection after every task, and scanning pandas takes longer than a short task does.
    """
    if os.environ.get(_FROZEN_MODULES_ENV_VAR) != (n_modules := str(len(sys.modules))):
        os.environ[_FROZEN_MODULES_ENV_VAR] = n_modules
        gc.freeze()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))
