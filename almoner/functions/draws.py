"""Deterministic pseudo-random values derived from a row's key.

Unlike ``rand``, they are stable across repartitioning and task retries. Values generated with
different salts are independent of each other.
"""

from almoner.functions.columns import literal

MANTISSA_BITS = 53


def random_bits(seed: int, salt: str, *keys: str) -> str:
    """Hash the seed, salt and keys to 64 uniformly distributed bits."""
    return f"xxhash64({literal(f'{salt}:{seed}')}, {', '.join(keys)})"


def uniform(seed: int, salt: str, *keys: str) -> str:
    """Return a double uniformly distributed in [0, 1)."""
    return f"(shiftrightunsigned({random_bits(seed, salt, *keys)}, {64 - MANTISSA_BITS}) / {2**MANTISSA_BITS}D)"
