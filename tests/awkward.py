"""Generate a small edge-case dataset with hot keys, ties, nulls, boundary values and malformed payloads.

All people, addresses and corrupted messages here are synthetic test data.
"""

import json
import random
import uuid
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hirestream.sources.dataset import SCHEMAS

FILES_PER_TABLE = 3
START = datetime(2025, 3, 9, 22, 30, tzinfo=UTC)

_INT_EXTREMES = [-(2**31), 2**31 - 1]
_ABSENT_COLUMN = {
    "application_messages": "topic",
    "candidate_messages": "topic",
    "metric_messages": "msg_key",
}
_POSITIONS = {
    1: "Data Analyst",
    2: "data analyst",
    3: None,
    5: 'Café "Nord", A/B',
    70: "",
    -4: None,
}
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"[]",
    b'[{"id": "a", "application_count": 1}]',
    b'"text"',
    b"{}",
    b'{"id": "a", "score": "85", "application_count": 1, "city": "cut',
    b'{"id": "a", "application_count": 1} and more',
    b'{"id": "a", "application_count": 1}{"id": "b"}',
    b"{'id': 'a', 'application_count': 1}",
    b'{"id": "\xff\xfe", "application_count": 1}',
    b"\x8f\xc0\x00",
]
_MISTYPED_VALUES = [
    "85",
    85.5,
    85.0,
    99999999999,
    True,
    [1],
    {"a": 1},
    "last spring",
    "2025-02-30T00:00:00Z",
    "",
]


class _DataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.ids = [
            str(uuid.UUID(int=self.random.getrandbits(128))) for _ in range(120)
        ]
        self.candidates = {key: self.person(key) for key in self.ids[:60]}

    def one_of(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *edge_cases):
        return self.one_of(*edge_cases) if self.random.random() < 0.12 else default

    def hot(self, values):
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def time(self) -> datetime:
        """Return a timestamp on a 30-minute grid with occasional jitter, to exercise boundaries and ties."""
        offsets = {
            "days": self.one_of(0, 0, 0, 1, 3, 7, 8),
            "minutes": 30 * self.random.randrange(6) + self.mostly(0, 1),
            "microseconds": self.mostly(0, 1, -1, 1500),
        }
        return START + timedelta(**offsets)

    def candidate_id(self) -> str | None:
        return self.mostly(self.hot(self.ids[:70]), None, "", self.ids[1].upper())

    def position_id(self) -> int | None:
        return self.mostly(self.hot(list(_POSITIONS)[:-1]), None, 9, 2**40)

    def score(self) -> int | None:
        return self.mostly(
            self.random.randrange(28, 102), None, -12, 20, 21, *_INT_EXTREMES
        )

    def years(self) -> int | None:
        return self.mostly(self.random.randrange(11), None, -3, -1, 40)

    def offered_id(self) -> str | None:
        key = self.hot(self.ids[:40:-1])
        return self.mostly(key, None, key.upper(), f"{key}\n", f" {key}", key[:-1], "")

    def person(self, candidate_id: str | None) -> dict:
        email = f"user{self.random.randrange(150)}@mail.example"
        pre_epoch_time = datetime(1969, 12, 28, 23, 59, 59, tzinfo=UTC)
        return {
            "id": candidate_id,
            "full_name": self.mostly(
                "Ada Example", None, "", "  ", "😀" * 100, "é" * 101, "[Ada]", "a\tb\\"
            ),
            "gender": self.mostly("female", None, "Female", "x" * 10, "x" * 11, "true"),
            "age": self.mostly(self.one_of(18, 24, 25, 35, 36, 60), None, -1, 999),
            "email": self.mostly(
                email,
                None,
                "",
                f" {email.upper()} ",
                "É@mail.example",
                "é@mail.example",
            ),
            "phone": self.mostly(
                f"+999 {self.random.randrange(150)}", None, "none", "(999) 1", "٩٩٩"
            ),
            "city": self.mostly("Northby", None, "", "northby "),
            "country": self.one_of("Aland", "aland", "Borland", None),
            "nationality": self.one_of("XA", "XB", None),
            "picture_url": self.mostly("https://faces.example/1.jpg", None, "u" * 500),
            "registered_at": self.mostly(self.time(), None, pre_epoch_time),
        }

    def spelled(self, timestamp: datetime):
        local_time = timestamp.astimezone(timezone(timedelta(hours=-2, minutes=-30)))
        alternate_formats = (
            local_time.isoformat(),
            timestamp.replace(tzinfo=None).isoformat(),
            int(timestamp.timestamp()),
        )
        return self.mostly(
            timestamp.isoformat().replace("+00:00", "Z"), *alternate_formats
        )

    def payload(self, fields: dict) -> bytes | None:
        members = [
            (k, self.spelled(v) if isinstance(v, datetime) else v)
            for k, v in fields.items()
        ]
        self.random.shuffle(members)
        key = members[0][0]
        members = self.mostly(
            members,
            members[1:],
            [*members, (key.upper(), 1), ("extra", {"id": "nested"})],
            [(key, self.one_of(*_MISTYPED_VALUES)), *members],
        )
        members = self.mostly(
            members, [*members, (key, self.one_of(None, *_MISTYPED_VALUES))]
        )
        ensure_ascii = self.one_of(True, False)
        text = ", ".join(
            f'"{key}": {json.dumps(value, ensure_ascii=ensure_ascii)}'
            for key, value in members
        )
        return self.mostly(f" {{{text}}}\n".encode(), *_MALFORMED_PAYLOADS)

    def announcement(self) -> dict:
        key = self.candidate_id()
        person = self.mostly(self.candidates.get(key), None) or self.person(key)
        return {"msg_key": self.mostly(key, self.candidate_id()), "fields": person}

    def application_event(self) -> dict:
        event = self.announcement()
        position_id = self.position_id()
        fields = {
            "position_id": position_id,
            "position_name": self.mostly(_POSITIONS.get(position_id), "Former name"),
            "status": "submitted",
            "score": self.score(),
            "experience_years": self.mostly(self.years(), *_INT_EXTREMES),
        }
        optional_fields = self.one_of(
            {}, {"candidate_id": self.candidate_id(), "submitted_at": self.time()}
        )
        return event | {"fields": event["fields"] | fields | optional_fields}

    def metric_update(self) -> dict:
        position_id = self.position_id()
        means = {
            "total_score": self.random.uniform(30, 100),
            "total_experience_years": 4,
            "average_age": 3e1,
        }
        fields_by_topic = {
            "applications_per_position": {
                "position_id": position_id,
                "position_name": _POSITIONS.get(position_id),
            },
            "applications_per_score_range": {
                "score_range": self.one_of(30, 40, None),
                "position_name": "x",
            },
            "applications_per_experience_years": {
                "experience_years_range": self.one_of(0, 2, -2, None)
            },
            "another_topic": {"score_range": 30},
        }
        topic = self.hot(list(fields_by_topic))
        count = {
            "application_count": self.mostly(self.random.randrange(5), 2**40, None)
        }
        return {"topic": topic, "fields": fields_by_topic[topic] | means | count}

    def messages(self, row_factory, count: int) -> list[dict]:
        rows = []
        for index in range(count):
            row = row_factory()
            row = row | {
                "msg_value": self.payload(row["fields"]),
                "msg_time": self.time(),
            }
            is_duplicate = rows and self.random.random() < 0.2
            partition_offset = {
                "msg_partition": self.hot([0, 1, 7]),
                "msg_offset": 2**32 + index,
            }
            rows.append((self.hot(rows) if is_duplicate else row) | partition_offset)
        return rows

    def response(self, response_id: int) -> dict:
        person = self.person(self.offered_id())
        registered_at = person["registered_at"] and person["registered_at"].isoformat()
        profile = {
            "login": {"uuid": person["id"]},
            "name": {"first": person["full_name"], "last": self.one_of("Doe", None)},
            "gender": person["gender"],
            "dob": {"age": self.mostly(person["age"], "30", 30.5, 2**40)},
            "email": person["email"],
            "phone": self.mostly(person["phone"], 999123),
            "location": {
                "city": person["city"],
                "country": person["country"],
                "tags": ["a"],
            },
            "nat": person["nationality"],
            "picture": {"large": person["picture_url"]},
            "registered": {"date": self.mostly(registered_at, "31/02/2025")},
        }
        nested_field = self.one_of("name", "dob", "location", "picture", "registered")
        profile = self.mostly(
            profile,
            profile | {nested_field: self.one_of(None, "text", 5, [1, {"age": 2}])},
        )
        malformed_arrays = (
            [None, profile],
            [profile, 5, {}],
            [json.dumps(profile)],
            [[profile]],
        )
        edge_cases = ([], None, "none", profile, *malformed_arrays)
        body = json.dumps(
            {"results": self.mostly([profile], [{}], *edge_cases), "info": {"page": 1}}
        )
        return {
            "response_id": response_id,
            "fetched_at": self.time(),
            "http_status": self.mostly(200, 200, None, 503),
            "body": self.mostly(
                body, None, "", body[:-5], f"{body}}}", f"[{body}]", "<html>", "{}"
            ),
        }

    def application(self, index: int) -> dict:
        return {
            "id": 3 * index - 10,
            "candidate_id": self.candidate_id(),
            "position_id": self.position_id(),
            "status": self.one_of(
                "submitted", "accepted", "rejected", "withdrawn", "REJECTED ", "", None
            ),
            "score": self.score(),
            "experience_years": self.years(),
            "submitted_at": self.mostly(self.time(), None),
        }

    def request(self, request_id: int) -> dict:
        return self.application(request_id) | {
            "request_id": request_id,
            "experience_years": self.mostly(self.years(), *_INT_EXTREMES),
            "score_noise": self.mostly(
                self.random.randint(-5, 5), None, *_INT_EXTREMES
            ),
            "received_at": self.time(),
        }

    def load(self, load_id: int) -> dict:
        person = self.mostly(
            self.person(self.offered_id()), self.one_of(*self.candidates.values())
        )
        return person | {"load_id": load_id, "loaded_at": self.time()}

    def deletion(self, delete_id: int) -> dict:
        return {
            "delete_id": delete_id,
            "requested_at": self.time(),
            "candidate_id": self.mostly(self.one_of(*self.ids[1:70]), None),
            "position_id": self.one_of(None, None, None, 2, 9, -4),
        }

    def refresh(self, refresh_id: int) -> dict:
        return {
            "refresh_id": refresh_id,
            "session_id": self.hot(range(20)),
            "refreshed_at": self.time(),
            "interval_seconds": self.one_of(1, 60, None),
        }

    def redelivered(self, row_factory, count: int) -> list[dict]:
        rows = [row_factory(index) for index in range(count)]
        return rows + [self.hot(rows) for _ in range(count // 2)]


def make_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows for every table, in random order."""
    generator = _DataGenerator(seed)
    tables = {
        "positions": [{"id": key, "name": name} for key, name in _POSITIONS.items()],
        "candidates": list(generator.candidates.values()),
        "applications": [generator.application(index) for index in range(400)],
        "application_messages": generator.messages(generator.application_event, 500),
        "candidate_messages": generator.messages(generator.announcement, 200),
        "metric_messages": generator.messages(generator.metric_update, 300),
        "profile_responses": generator.redelivered(generator.response, 250),
        "candidate_loads": generator.redelivered(generator.load, 200),
        "application_requests": generator.redelivered(generator.request, 200),
        "delete_requests": generator.redelivered(generator.deletion, 16),
        "dashboard_refreshes": [generator.refresh(index) for index in range(150)],
    }
    return {
        name: generator.random.sample(rows, len(rows)) for name, rows in tables.items()
    }


def write_data(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write several Parquet files per table to ``data_dir``; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        fields = [
            field
            for field in to_arrow_schema(schema)
            if field.name != _ABSENT_COLUMN.get(name)
        ]
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE if name in tables else 1):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[part::FILES_PER_TABLE], pa.schema(fields)
            )
            pq.write_table(
                arrow_table, data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(data_dir)
