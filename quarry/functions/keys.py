"""Seeded randomness derived from row keys.

A value drawn from a global random stream depends on row order and therefore
on partitioning; a value hashed from (seed, key) does not. The uniform value is
the first 13 hex digits of md5(seed || ':' || key) divided by 2^52, which both
Spark and SQL engines can compute, so a split is reproducible anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)


def _key_text(*keys: Column | str) -> Column:
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.concat_ws(":", *[p.cast("string") for p in parts])


def uniform(seed: int | str, *keys: Column | str) -> Column:
    """A uniform value in [0, 1) fixed by ``seed`` and the key columns."""
    text = F.concat(F.lit(f"{seed}:"), _key_text(*keys))
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("long") / F.lit(_TWO_52)


def uniform_sql(seed: int | str, key_sql: str) -> str:
    """The same value as :func:`uniform` written as SQL text over one key."""
    return (f"(CAST(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 13))"
            f" AS BIGINT) / 4503599627370496.0)")


def poisson_one(seed: int | str, *keys: Column | str) -> Column:
    """A Poisson(1) count from the key hash, by inverting the cumulative law.

    Used for bootstrap weights where an exact multinomial draw is not needed.
    """
    u = uniform(seed, *keys)
    # Cumulative Poisson(1) probabilities for 0..9; beyond that the tail is below 1e-7.
    cdf = [0.36787944117144233, 0.7357588823428847, 0.9196986029286058,
           0.9810118431238462, 0.9963401531726563, 0.9994058151824183,
           0.9999167588507119, 0.9999897508033253, 0.9999988747974020,
           0.9999998888967280]
    expr = F.lit(10)
    for k in range(len(cdf) - 1, -1, -1):
        expr = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(expr)
    return expr
