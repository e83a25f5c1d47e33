"""Spark jobs and operators for validating, cleaning, blending and planning advertising data."""

import sys

from pyspark import cloudpickle

from mediatally.facts import FactSpec, Measures
from mediatally.session import build_session

__all__ = ["FactSpec", "Measures", "build_session"]
__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
