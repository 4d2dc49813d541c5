"""Deterministic pseudo-random values derived from a seeded hash of the row key.

Unlike ``rand()``, they are stable across file layouts and task retries.
"""

from holdfast.functions.sql import literal


def uniform(salt: str, seed: int, key: str = "customer_id") -> str:
    """Return SQL for a uniform sample from [0, 1). Different salts or seeds give independent samples."""
    return f"(shiftrightunsigned(xxhash64({literal(f'{salt}:{seed}')}, {key}), 11) / {literal(2.0**53)})"


def normal(salt: str, seed: int, key: str = "customer_id") -> str:
    """Return SQL for a standard normal sample, using the Box-Muller transform."""
    radius = uniform(f"{salt}:radius", seed, key)
    angle = uniform(f"{salt}:angle", seed, key)
    return f"(sqrt(-2 * ln(1 - {radius})) * cos(2 * pi() * {angle}))"
