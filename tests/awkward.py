"""Small input tables dominated by edge cases: nulls, ties, duplicates, boundary values, outliers and hot keys.

All data is synthetic, and the malformed CSV lines are corrupted intentionally.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)

from millrace.sources.schemas import RAW_SCHEMAS, extract_name
from tests.support import land_file

ROW_COUNTS = {
    "raw_accounts": 40,
    "raw_subscriptions": 200,
    "raw_feature_usage": 900,
    "raw_support_tickets": 400,
    "raw_churn_events": 150,
}
FILES_PER_TABLE = 3

_TEXTS = {
    "account_name": [
        "Acme",
        'Say "hi", Ltd',
        "back\\slash\\",
        " padded ",
        "Ünï 株式会社",
        "two\nlines",
        "#1",
        "null",
    ],
    "industry": ["Software", "Retail", "retail", "Health "],
    "country": ["US", "NA", "us"],
    "referral_source": ["ads", "organic"],
    "plan_tier": [
        "Basic",
        "Basic",
        "Pro",
        "Pro",
        "Enterprise",
        "Enterprise",
        "pro",
        "none",
    ],
    "billing_frequency": ["monthly"] * 4 + ["annual"] * 3 + ["Monthly"],
    "feature_name": [
        "api",
        "API",
        "api ",
        "",
        "export",
        "charts",
        "übersicht",
        "～",
        "😀",
    ],
    "priority": ["low", "medium", "high", "urgent", "High", "other", ""],
    "reason_code": [
        "pricing",
        "support",
        "budget",
        "features",
        "competitor",
        "unknown",
        "Pricing",
    ],
    "feedback_text": [
        "",
        "  ",
        "\t",
        " ",
        "　 too dear ",
        'slow, "very" slow\r\n',
        "\\",
        "a\rb",
        "🙁",
    ],
}
_AMOUNTS = [
    "0.00",
    "0.01",
    "0.15",
    "100.00",
    "100.00",
    "100.00",
    "250.00",
    "999.99",
    "1200.00",
    "-100.00",
    "-0.50",
]
_BAD_FIELDS = [
    *[
        "n/a",
        " 1",
        "1 ",
        "+1",
        "1.",
        ".5",
        "1e3",
        "12.5",
        "1.005",
        "-0.005",
        "007",
        "-0",
        "٣",
        "2147483648",
    ],
    *[
        "9223372036854775808",
        "9999999999999999.995",
        "yes",
        "TRUE",
        "t",
        "2023-02-30",
        "2023-2-3",
        "2024-02-29",
    ],
    *[
        "2023-01-01 24:00:00",
        "2023-03-12 00:30:00",
        "2023-01-01T10:00:00",
        '""',
        '"7"',
        '"a""b"',
        'a"b',
        '"a',
        '"a"b',
    ],
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values: Sequence[Any]) -> Any:
        return self.random.choice(values)

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def reference(self, table: str) -> int:
        """Generate a foreign key to `table`. A third of the values are a single hot key, and a few are orphaned."""
        return (
            1
            if self.sometimes(1 / 3)
            else self.random.randrange(-2, ROW_COUNTS[table] + 3)
        )

    def day(self) -> date:
        base_date = date(2022, 11, 1) + timedelta(self.random.randrange(880))
        return base_date.replace(day=1) + timedelta(
            self.pick([-1, -1, 0, 0, 1, 10, 11, 29])
        )

    def moment(self) -> datetime:
        offset = timedelta(
            hours=self.pick([0, 0.5, 3, 6, 6, 11.5, 12, 18]),
            microseconds=self.pick([0, 0, 0, -1, 1]),
        )
        return datetime.combine(self.day(), datetime.min.time()) + offset

    def value(self, field: StructField) -> Any:
        generators_by_type: dict[type, Callable[[], Any]] = {
            LongType: lambda: self.reference(f"raw_{field.name.removesuffix('_id')}s"),
            StringType: lambda: self.pick(_TEXTS[field.name]),
            BooleanType: lambda: self.sometimes(0.3),
            DateType: self.day,
            TimestampNTZType: self.moment,
            DecimalType: lambda: self.pick(_AMOUNTS),
            IntegerType: lambda: self.pick(
                [-1, 0, 1, 1, 2, 3, 5, 40, 200, 2_000_000_000]
            ),
        }
        return (
            None if self.sometimes(0.08) else generators_by_type[type(field.dataType)]()
        )

    def record(self, table: str, record_id: int) -> dict[str, Any]:
        key_field, *value_fields = RAW_SCHEMAS[table].fields
        return {key_field.name: record_id} | {
            field.name: self.value(field) for field in value_fields
        }

    def subscription(
        self, subscription_id: int, existing_records: Sequence[dict]
    ) -> dict[str, Any]:
        record = self.record("raw_subscriptions", subscription_id) | {
            "account_id": self.reference("raw_accounts")
        }
        base_record = self.pick(existing_records) if existing_records else record
        if self.sometimes(0.1):
            return base_record | {"subscription_id": subscription_id}
        if base_record["end_date"] and self.sometimes(0.4):
            record |= {
                "account_id": base_record["account_id"],
                "start_date": base_record["end_date"] + timedelta(1),
            }
        if record["start_date"] and self.sometimes(0.8):
            record["end_date"] = record["start_date"] + timedelta(
                self.pick([-40, -1, 0, 13, 30, 59, 60, 120, 364])
            )
        return record

    def raw_tables(self) -> dict[str, list[dict]]:
        tables = {
            table: [self.record(table, n) for n in range(count)]
            for table, count in ROW_COUNTS.items()
        }
        subscriptions = tables["raw_subscriptions"] = []
        for subscription_id in self.random.sample(
            range(ROW_COUNTS["raw_subscriptions"]), ROW_COUNTS["raw_subscriptions"]
        ):
            subscriptions.append(self.subscription(subscription_id, subscriptions))
        subscriptions[0] |= {
            "start_date": date(1900, 1, 1),
            "end_date": date(9999, 12, 31),
        }
        usage = tables["raw_feature_usage"]
        usage += [
            self.pick(usage) | {"usage_duration_secs": self.pick([1, 2])}
            for _ in range(60)
        ] + [usage[0]] * 50
        usage += [
            self.record("raw_feature_usage", self.pick(usage)["usage_id"])
            for _ in range(60)
        ]
        return tables

    def updates(self, subscriptions: Sequence[dict]) -> list[dict]:
        current_by_id = {row["subscription_id"]: row for row in subscriptions[1:]}
        updates = []
        for change_id in range(300):
            subscription_id = self.reference("raw_subscriptions")
            change_type = self.pick(["update"] * 4 + ["insert", "delete"])
            if subscription_id not in current_by_id or self.sometimes(0.6):
                current_by_id[subscription_id] = self.subscription(
                    subscription_id, subscriptions[1:]
                )
            changed_at = datetime(2025, 1, 28) + timedelta(
                days=self.pick(range(9)), hours=self.pick(range(9))
            )
            lag = timedelta(
                seconds=self.pick([-0.5, 0, 1.5, 86_400, 86_400.5, 86_401, 3_000_000])
            )
            change_metadata = {
                "change_id": change_id,
                "change_type": change_type,
                "changed_at": changed_at,
            }
            row = (
                {"subscription_id": subscription_id}
                if change_type == "delete"
                else current_by_id[subscription_id]
            )
            updates.append(change_metadata | {"synced_at": changed_at + lag} | row)
        return updates + self.random.choices(updates, k=40)

    def line(self, record: dict[str, Any]) -> str:
        fields = [_csv_field(value) for value in record.values()]
        if self.sometimes(0.4):
            fields[self.random.randrange(len(fields))] = self.pick(_BAD_FIELDS)
        line = ",".join(fields)
        return self.pick(
            [line] * 12
            + ["", line + ",", line[: len(line) // 2], line.replace(",", ";")]
        )

    def extract_lines(self, tables: dict[str, list[dict]]) -> list[dict]:
        lines_by_file = {
            extract_name(table): [
                ",".join(RAW_SCHEMAS[table].names),
                *map(self.line, records),
            ]
            for table, records in tables.items()
        }
        lines_by_file["notes.csv"] = [
            "a,b,c,d,e,f",
            "1,1,2024-01-01,2024-01-01,,TRUE",
            '2,1.5,,2024-01-01 10:00:00,"",false',
        ]
        lines = [
            {
                "file_id": file_id,
                "file_name": name,
                "line_no": line_no,
                "landed_at": "2025-01-02",
                "line_text": text,
            }
            for file_id, (name, file_lines) in enumerate(lines_by_file.items())
            for line_no, text in enumerate(file_lines, start=1)
        ]
        return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def _csv_field(value: Any) -> str:
    if isinstance(value, datetime):
        value = value.replace(microsecond=0)
    text = "" if value is None else " ".join(str(value).splitlines())
    return '"' + text.replace('"', '""') + '"' if '"' in text or "," in text else text


def write_edge_case_dataset(data_dir: Path, seed: int) -> str:
    """Write every input table in random row order, split across several files that streams read as new arrivals."""
    generator = _EdgeCaseGenerator(seed)
    raw_tables = generator.raw_tables()
    feeds = {
        "subscription_updates": generator.updates(raw_tables["raw_subscriptions"]),
        "extract_lines": generator.extract_lines(raw_tables),
    }
    for table, records in (raw_tables | feeds).items():
        generator.random.shuffle(records)
        for file_index in range(FILES_PER_TABLE):
            land_file(data_dir, table, records[file_index::FILES_PER_TABLE])
    return str(data_dir)
