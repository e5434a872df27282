"""Deterministic pseudorandom values that depend only on a seed and a row's key.

Unlike `rand(seed)`, they are stable across partitioning, row order and task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cloakroom.functions.ids import hmac_sha256


def is_sampled(key: Column, probability: float, seed: int) -> Column:
    """Return true for about the given fraction of keys, by thresholding the MD5 of `seed|key`."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability lies between 0 and 1: {probability}")
    digest = F.md5(F.concat(F.lit(f"{seed}|"), key.cast("string")))
    return _hex_prefix_to_long(digest, 8) < math.ceil(probability * 16**8)


def hash_randint(
    upper_bound: int | Column, key: Column, seed: int, purpose: str
) -> Column:
    """Return an integer in `[0, upper_bound)`. Values for different purposes are independent."""
    return F.pmod(F.xxhash64(F.lit(f"{seed}|{purpose}"), key), F.lit(upper_bound))


def laplace_noise(key: Column, scale: float, secret: bytes) -> Column:
    """Return Laplace noise per key that cannot be predicted or removed without the secret."""
    n_digits = 13
    centred = (
        _hex_prefix_to_long(hmac_sha256(key, secret), n_digits) + 0.5
    ) / 16**n_digits - 0.5
    return -scale * F.signum(centred) * F.log1p(-2 * F.abs(centred))


def _hex_prefix_to_long(hex_digest: Column, n_digits: int) -> Column:
    return F.conv(F.substring(hex_digest, 1, n_digits), 16, 10).cast("bigint")
