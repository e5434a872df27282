"""Patient IDs and keyed pseudonyms."""

import hashlib
import secrets

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"

# Block size and pad bytes of HMAC-SHA256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def is_uuid(text: Column) -> Column:
    """Check whether `text` is exactly 8-4-4-4-12 hex digits, ignoring case."""
    return text.rlike(_UUID_PATTERN)


def encode_identity(name: Column, dob: Column) -> Column:
    """Encode an identity as `yyyy-MM-dd|name`. Dates never contain `|`, so this is unambiguous."""
    return F.concat(dob.cast("string"), F.lit("|"), name)


def decode_identity(text: Column) -> list[Column]:
    """Split the output of `encode_identity` into `name` and `dob` columns."""
    return [
        F.substr(text, F.instr(text, "|") + 1).alias("name"),
        F.substring_index(text, "|", 1).cast("date").alias("dob"),
    ]


def hmac_sha256(message: Column, key: bytes) -> Column:
    """Compute the HMAC-SHA256 of a string column as 64 lowercase hex digits.

    The padded keys are passed as scalar subqueries rather than as literals, which keeps them
    out of query plans and event logs.
    """
    if not key:
        raise ValueError("the secret key is empty")
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    block = key.ljust(_BLOCK_BYTES, b"\0")

    def pad_key(pad: int) -> Column:
        key_table = pa.table({"padded_key": [bytes(byte ^ pad for byte in block)]})
        return SparkSession.active().createDataFrame(key_table).scalar()

    inner = F.unhex(F.sha2(F.concat(pad_key(_INNER_PAD), message.cast("binary")), 256))
    return F.sha2(F.concat(pad_key(_OUTER_PAD), inner), 256)


def new_uuid(secret_key: bytes | None = None) -> Column:
    """Generate an ID from the HMAC of each row's `name` and `dob`, formatted as a UUID.

    With a key, the ID is deterministic across runs (version 8). Without one, an ephemeral key is
    generated for this call, which makes the ID random (version 4). Unlike Spark's `uuid()`, it is
    still equal for all rows of one person and does not change when a lost partition is recomputed.
    The hash is always keyed because names and birth dates are easy to enumerate.
    """
    version, key = (
        (4, secrets.token_bytes(32)) if secret_key is None else (8, secret_key)
    )
    digest = hmac_sha256(encode_identity(F.col("name"), F.col("dob")), key)
    groups_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(digest, groups_pattern, f"$1-$2-{version}$3-8$4-$5")
