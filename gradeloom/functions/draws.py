"""Deterministic pseudo-random values.

Each value is a hash of the seed, a salt and the row's key. Unlike ``rand()``, the result is stable
across task retries and changes in input partitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform non-negative 63-bit hash of the keys. Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *keys), 1)


def seeded_random_int(
    bound: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a uniformly distributed integer in ``[0, bound)``."""
    return seeded_hash(seed, salt, *keys) % bound
