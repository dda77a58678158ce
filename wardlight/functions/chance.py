"""Deterministic pseudo-random values derived from a row's key.

``rand()`` depends on partitioning and row order, so its results vary across clusters and task
retries. Hashing the key gives the same value on every run.
"""

from wardlight.functions.literals import literal


def random_bits(salt: str, seed: int, *key_cols: str) -> str:
    """Generate 64 pseudo-random bits per key. Different salts or seeds give independent values."""
    return f"xxhash64({literal(salt)}, {seed}, {', '.join(key_cols)})"


def uniform(salt: str, seed: int, *key_cols: str) -> str:
    """Generate a uniformly distributed value in [0, 1) per key."""
    return f"(shiftrightunsigned({random_bits(salt, seed, *key_cols)}, 11) / {2**53}D)"
