"""Small test tables sampled from a few edge-case values, so nulls, ties and duplicates are common.

All data is synthetic, including the malformed payloads and the SQL injection string.
"""

import json
import random
from datetime import date, datetime, timedelta
from typing import NamedTuple

from cloakroom.schemas import BATCH_STAGES
from tests.support import patient_id, raw_message

NAMES = [
    "Ada Park",
    "ada park",
    "Ada Park ",
    "Ada  Park",
    "Ada Prak",
    "Park, Ada",
    "Zoë O'Neil",
    "Zoë O'Neil",
    "Zoe O'Neil",
    "x'); DROP TABLE identity_registry; --",
    'Quote " and \\ slash',
    "Line\nbreak|bar",
    "李 明",
    "\U00020bb7田 明",
    "Long " * 80,
    "",
    "  ",
]
DATES = [
    date(1990, 1, 2),
    date(1990, 2, 1),
    date(1, 1, 1),
    date(1582, 10, 10),
    date(2090, 1, 2),
]
COLORS = ["Red", "Red", "Red", "red", " Red ", "", None, 'a,"b"\r\n', "park 1990-01-02"]
COLORS += ["\U0001f308" * 15]
OVERLONG_COLORS = ["sixteen letters!", "Red" + " " * 13, "x" * 31]
PLACEHOLDER_IDENTITY = ("Unknown Patient", date(1900, 1, 1))

MALFORMED_PAYLOADS = [
    None,
    None,
    b"",
    b"null",
    b"{}",
    b"[]",
    b"plain text",
    b'[{"name": "Ada Park", "DOB": "1990-01-02"}]',
    b'{"name": "Ada Park", "DOB": "1990-01-02"',
    b'{"name": "Ada \xff", "DOB": "1990-01-02"}',
    b'{"name": null, "DOB": "1990-01-02", "tags": [1, 2], "urgent": true}',
    b'{"name": "Ada Park", "dob": "1990-01-02", "visit": {"DOB": "1990-01-02"}}',
    b'{"name": "Ada Park", "DOB": 19900102}',
    b'{"name": "Ada Park", "DOB": "1990-02-30"}',
    b'{"name": "Ada Park", "DOB": "1990-1-2"}',
    b'{"name": "Ada Park", "DOB": "0000-01-02"}',
    b'{"name": "Ada Park", "DOB": "01/02/1990"}',
    b'{"name": "New Person", "DOB": "12/31/1999"}',
    b'{"name": "New Person", "DOB": "31/12/1999"}',
]

# Offsets in seconds at and around the time thresholds used by the jobs.
_BOUNDARY_OFFSETS_SECONDS = [
    0,
    0,
    0.000001,
    2,
    2.000001,
    5,
    5.000001,
    10,
    60,
    300,
    1800,
    1800.000001,
    -1,
]

_rng = random.Random(7)
_PEOPLE = [(name, dob) for name in NAMES for dob in DATES]
_IDS = [patient_id(number) for number in range(60)]


class Record(NamedTuple):
    ingest_ts: datetime
    msg_id: int
    name: str
    dob: date
    favorite_color: str | None


def _random_identity():
    return PLACEHOLDER_IDENTITY if _rng.random() < 1 / 3 else _rng.choice(_PEOPLE)


def _random_nullable_identity():
    name, dob = _random_identity()
    return _rng.choice([(name, dob)] * 8 + [(None, dob), (name, None)])


def _add_random_offset(timestamp):
    return timestamp + timedelta(seconds=_rng.choice(_BOUNDARY_OFFSETS_SECONDS))


def _random_timestamp():
    return _add_random_offset(datetime(2024, 1, _rng.choice([3, 14, 15, 16, 22, 28])))


def _with_duplicates(rows):
    repeated = rows + _rng.choices(rows, k=len(rows) // 5) + rows[:1] * 20
    return _rng.sample(repeated, len(repeated))


def _generate_messages():
    """Return all generated messages and the records the stores are expected to accept."""
    messages, accepted = [], []
    for msg_id in _rng.sample(range(150, 600), 240):
        (name, dob), color = _random_identity(), _rng.choice(
            COLORS * 3 + OVERLONG_COLORS
        )
        fields = {"favorite_color": color, "DOB": dob.isoformat(), "name": name}
        payload = json.dumps(fields, ensure_ascii=_rng.random() < 0.5).encode()
        messages.append(
            raw_message(msg_id, payload, _rng.choice(_BOUNDARY_OFFSETS_SECONDS))
        )
        if color not in OVERLONG_COLORS:
            accepted.append(Record(messages[-1][3], msg_id, name, dob, color))
    for msg_id, payload in enumerate(MALFORMED_PAYLOADS, start=2**40):
        messages.append(raw_message(msg_id, payload, 300))
    return _with_duplicates(messages), sorted(accepted)


def _generate_master_records(registry):
    registered_ids = {(name, dob): uuid for name, dob, uuid in registry}
    records = []
    for msg_id in range(-20, 180):
        identity = _random_identity()
        ingest_ts = _random_timestamp()
        uuid = _rng.choice(
            [registered_ids.get(identity, _IDS[45])] * 6 + [_rng.choice(_IDS[:50])]
        )
        write_metadata = (
            _rng.choice([_add_random_offset(ingest_ts)] * 4 + [_random_timestamp()]),
            _rng.randrange(12),
        )
        records.append(
            (msg_id, ingest_ts, *write_metadata, uuid, *identity, _rng.choice(COLORS))
        )
    return _with_duplicates(records)


def _generate_batch_log():
    errors = [
        None,
        ("registry", "Ada Park exists"),
        ("public_new", None),
        (None, "?"),
        ("x", ""),
    ]
    errors += [("public_known", "born 1990-01-02")]
    previews = [
        None,
        "[]",
        '{"uuid": "a", "name": "Ada Pa',
        '{"uuid": 7, "favorite_color": ""}',
    ]
    previews += [
        '{"uuid": "b", "name": "Ada Park", "DOB": "1990-01-02"}',
        '{"name": null}',
    ]
    attempts = {}
    for _ in range(30):
        timestamps = [_random_timestamp()]
        for _ in BATCH_STAGES:
            timestamps.append(
                _add_random_offset(timestamps[-1])
                if timestamps[-1] and _rng.random() < 0.95
                else None
            )
        array_fields = [
            _rng.choice([None, [], _rng.choices(pool, k=3)])
            for pool in (errors, previews)
        ]
        batch_id = _rng.randrange(2, 16)
        attempts[batch_id, timestamps[0]] = (batch_id, *timestamps, *array_fields)
    return _with_duplicates(list(attempts.values()))


def _generate_sent_records(master_records):
    sent_records = [
        (stored_ts - timedelta(seconds=_rng.choice(_BOUNDARY_OFFSETS_SECONDS)), *fields)
        for _, _, stored_ts, _, _, *fields in master_records[:80]
    ]
    sent_records += [
        (
            _random_timestamp(),
            *_random_nullable_identity(),
            _rng.choice(COLORS + OVERLONG_COLORS),
        )
        for _ in range(40)
    ]
    return [
        (sent_id, _rng.randrange(70), *record)
        for sent_id, record in enumerate(sent_records, start=-5)
    ]


def _generate_preregistrations():
    def random_proposed_id():
        uuid = _rng.choice(_IDS)
        return _rng.choice(
            [uuid, uuid, uuid, uuid.upper(), uuid[:-1], uuid + "\n", None]
        )

    return [
        (entry_id, *_random_nullable_identity(), random_proposed_id())
        for entry_id in range(80, 0, -1)
    ]


def _generate_requests():
    kinds = (
        ["lookup"] * 50 + ["as_of"] * 50 + ["export", "erase", "Erase", "lookup "] * 5
    )
    return [
        (
            request_id,
            _random_timestamp(),
            request_id % 4,
            kind,
            *_random_nullable_identity(),
            _rng.choice([None, _random_timestamp()]),
        )
        for request_id, kind in enumerate(kinds)
    ]


_registry = [
    (*identity, _rng.choice(_IDS[:40])) for identity in _rng.sample(_PEOPLE, 55)
]
_registry.append((*PLACEHOLDER_IDENTITY, _IDS[0]))
_master_records = _generate_master_records(_registry)
_patient_messages, ACCEPTED = _generate_messages()

TABLES = {
    "patient_messages": _patient_messages,
    "identity_registry": _registry,
    "public_records": [(uuid, _rng.choice(COLORS)) for uuid in _rng.sample(_IDS, 48)],
    "master_records": _master_records,
    "batch_log": _generate_batch_log(),
    "sent_records": _generate_sent_records(_master_records),
    "preregistrations": _generate_preregistrations(),
    "access_requests": _generate_requests(),
    "reviewed_pairs": [
        (
            pair_id,
            *_random_identity(),
            *_random_identity(),
            _rng.choice([True, False, False, None]),
        )
        for pair_id in range(90)
    ],
    "color_catalog": [
        ("Red", "red"),
        ("red", "red"),
        ("Teal", "blue"),
        (OVERLONG_COLORS[0], "gray"),
    ],
}
