"""Deterministic pseudo-random values for sampling.

Each value is a hash of the row's key, so it is stable across task retries and independent of both
partitioning and other rows. ``rand()`` offers none of these guarantees.
"""

from collections.abc import Sequence

from geoloom.functions.expressions import literal

DEFAULT_SEED = 1


def random_rank(keys: Sequence[str], salt: str, seed: int) -> str:
    """Hash ``keys`` to a uniform 64-bit integer. Different salts give independent values."""
    return f"xxhash64({int(seed)}L, {literal(salt)}, {', '.join(keys)})"


def random_fraction(keys: Sequence[str], salt: str, seed: int) -> str:
    """Hash ``keys`` to a uniform value in [0, 1)."""
    return f"(shiftrightunsigned({random_rank(keys, salt, seed)}, 11) / {2**53}D)"
