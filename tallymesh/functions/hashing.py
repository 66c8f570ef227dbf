"""Deterministic hash expressions used for all randomization in the library.

Each hash is a pure function of a seed and the input value. Unlike ``rand()``, it is stable across
task retries and independent of row order and partitioning.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

DEFAULT_SEED = 42


def hash_key(seed: int, namespace: str) -> int:
    """Derive a 64-bit key so hashes with the same seed are independent across namespaces."""
    digest = hashlib.sha256(f"{seed}:{namespace}".encode()).digest()
    return int.from_bytes(digest[:8], "big", signed=True)


def seeded_hash(seed: int, namespace: str, *values: Column) -> Column:
    """Return a uniform 64-bit hash of ``values``."""
    return xxhash64(lit(hash_key(seed, namespace)).cast("long"), *values)


def affine_hash(value: Column, a: Column, b: Column, modulus: int) -> Column:
    """Return the non-negative result of ``(a * value + b) mod modulus`` for any 64-bit value.

    The computation cannot overflow as long as ``0 <= a, b < modulus < 2**31``.
    """
    return (pmod(value.cast("long"), lit(modulus)) * a + b) % modulus
