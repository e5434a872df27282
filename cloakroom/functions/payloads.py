"""The wire format: one UTF-8 JSON object per patient record."""

import random
import re
from collections.abc import Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Case-sensitive JSON keys of a message, in the order producers write them.
PAYLOAD_KEYS = ["name", "DOB", "favorite_color"]

ISO_DATE = "yyyy-MM-dd"

_DATE_PARTS = ["yyyy", "MM", "dd"]

# Padding is sliced from random text of this length, far larger than a compression window.
_PADDING_POOL_BYTES = 2**20

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def payload_text(payload: Column) -> Column:
    """Decode a payload to a string, or return null if it is not valid UTF-8."""
    text = payload.cast("string")
    # Only valid UTF-8 survives a decode/encode round trip unchanged. On long payloads this is
    # much faster than `try_validate_utf8`, which scans byte by byte.
    return F.when(F.format_string("%s", text) == text, text)


def payload_bytes(payload: Column) -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return F.coalesce(F.octet_length(payload), F.lit(0)).cast("bigint")


def parse_json_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse JSON text once, keeping the given top-level keys.

    Inspect the result with `is_malformed` and `get_json_field`.
    """
    schema = ", ".join(f"`{key}` string" for key in [*keys, _CORRUPT_RECORD_COLUMN])
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_malformed(parsed: Column) -> Column:
    """Return true if the input to `parse_json_object` was not a complete JSON object."""
    return parsed.isNull() | parsed[_CORRUPT_RECORD_COLUMN].isNotNull()


def get_json_field(parsed: Column, key: str) -> Column:
    """Return a field of a parsed object: strings unchanged, other types as compact JSON."""
    return F.when(parsed[_CORRUPT_RECORD_COLUMN].isNull(), parsed[key])


def recover_json_field(payload: Column, key: str) -> Column:
    """Extract the first string value for `key` from malformed JSON, such as a truncated message."""
    text = F.make_valid_utf8(payload.cast("string"))
    member = F.regexp_extract(
        text, rf'"{re.escape(key)}"\s*:\s*"(?:[^"\\]++|\\.)*+"', 0
    )
    return get_json_field(
        parse_json_object(F.concat(F.lit("{"), member, F.lit("}")), [key]), key
    )


def parse_date_candidates(text: Column) -> Column:
    """Return candidate dates: the ISO date if valid, else those from any year/month/day order."""
    digits = F.array(F.regexp_replace(text, "[^0-9]", ""))
    formats = ["".join(parts) for parts in permutations(_DATE_PARTS)]
    dates = F.transform(
        digits, lambda value: F.array(*[parse_date(value, [fmt]) for fmt in formats])
    )
    iso_date = parse_date(text)
    return F.when(iso_date.isNotNull(), F.array(iso_date)).otherwise(
        F.array_compact(dates[0])
    )


def parse_date(text: Column, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse `text` strictly with the first format that yields a valid date, or return null.

    A format is `yyyy`, `MM` and `dd` in any order with optional separators. Unlike a cast,
    this rejects padding, short fields, a trailing time and year 0.
    """
    return F.coalesce(
        *[_parse_one_format(text, date_format) for date_format in formats]
    )


def _parse_one_format(text: Column, date_format: str) -> Column:
    parts = _DATE_PARTS
    if any(date_format.count(part) != 1 for part in parts) or re.search(
        "[0-9]", date_format
    ):
        raise ValueError(
            f"a date format needs yyyy, MM and dd once each: {date_format!r}"
        )
    pattern = re.sub(
        "[yMd]", "[0-9]", re.escape(date_format).replace("yyyy", "(?!0000)yyyy")
    )
    iso_text = text
    if date_format != ISO_DATE:
        fields = [
            F.substring(text, date_format.index(part) + 1, len(part)) for part in parts
        ]
        iso_text = F.concat_ws("-", *fields)
    return F.when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("date"))


def encode_payload(name: Column, dob: Column, favorite_color: Column) -> Column:
    """Serialize a record to JSON bytes, including null fields."""
    values = [name, dob.cast("string"), favorite_color]
    record = F.struct(
        *[value.alias(key) for key, value in zip(PAYLOAD_KEYS, values, strict=True)]
    )
    return F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def pad_payload(payload: Column, n_bytes: int, compressible: bool = True) -> Column:
    """Pad a payload with a leading `notes` field of `n_bytes` hex digits that parsers must scan.

    `compressible` padding repeats one digest, so it is as costly to parse but uses little disk.
    """
    if compressible:
        padding = F.rpad(F.lit(""), n_bytes, F.sha2(payload, 512)).cast("binary")
    else:
        digits = (
            random.Random(0)
            .randbytes((_PADDING_POOL_BYTES + n_bytes) // 2)
            .hex()
            .encode()
        )
        pool = (
            SparkSession.active()
            .createDataFrame(pa.table({"digits": [digits]}))
            .scalar()
        )
        padding = F.substring(
            pool, F.pmod(F.hash(payload), _PADDING_POOL_BYTES) + 1, n_bytes
        )
    return F.concat(
        F.lit(b'{"notes":"'), padding, F.lit(b'",'), F.substr(payload, F.lit(2))
    )
