"""Deterministic pseudo-random values.

``rand(seed)`` depends on partitioning, so a retried task may produce different values. These functions hash each row's
keys instead, so results are reproducible across runs, row orders and clusters.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from mediatally.schema import column

_BITS = 48


def uniform(
    seed: int,
    salt: str,
    keys: Iterable[Column | str],
    bounds: tuple[float, float] = (0, 1),
) -> Column:
    """Return a uniform sample from ``[low, high)``. Different salts give independent samples for the same keys."""
    low, high = bounds
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{seed}:{salt}"), *map(column, keys)), 64 - _BITS
    )
    return hash_bits * ((high - low) / 2**_BITS) + low


def jitter(
    value: Column | str,
    seed: int,
    salt: str,
    keys: Iterable[Column | str],
    bounds: tuple[float, float],
) -> Column:
    """Multiply ``value`` by a per-key factor sampled uniformly from ``bounds``."""
    return column(value) * uniform(seed, salt, keys, bounds)
