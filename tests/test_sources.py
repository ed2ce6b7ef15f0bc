"""Tests for strict CSV parsing. The malformed lines and files are synthetic and deliberately corrupted."""

from __future__ import annotations

import csv
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    TimestampNTZType,
)

from millrace.functions.csv_text import parse_field, split_fields
from millrace.operators.frames import create_literal_df
from millrace.session import clone_session
from millrace.sources.csv_files import read_csv
from millrace.sources.extracts import (
    load_churn_extract,
    load_raw_extracts,
    parse_extracts,
)
from millrace.sources.inference import infer_extract_types
from millrace.sources.inferred_load import load_inferred_extracts
from millrace.sources.parquet import read_table
from millrace.sources.schemas import RAW_SCHEMAS
from tests.support import (
    assert_same_result,
    get_physical_plan,
    make_records,
    collect_rows,
    collect_values,
    write_csv_files,
    write_dataset,
)

CHURN_HEADER = ",".join(RAW_SCHEMAS["raw_churn_events"].names)


def applied(spark, column_fn, texts) -> dict:
    df = create_literal_df(spark, ({"text": text} for text in texts), "text string")
    return dict(collect_rows(df.withColumn("result", column_fn(col("text")))))


def reference_split_fields(line: str) -> list[str] | None:
    """Split `line` with Python's CSV reader, or return None if it does not conform to RFC 4180."""
    fields = next(csv.reader([line])) or [""]
    quoting_variants = [
        ['"' + f.replace('"', '""') + '"', *([] if '"' in f or "," in f else [f])]
        for f in fields
    ]
    return fields if line in map(",".join, product(*quoting_variants)) else None


def test_split_fields_follows_rfc_4180_for_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(7)
        for characters in product('a,"\\', repeat=length)
    ]
    assert applied(spark, split_fields, lines) == {
        line: reference_split_fields(line) for line in lines
    }


def test_long_quoted_field_is_preserved(spark):
    text = 'say "no", ü ' * 50_000
    line = '1,"' + text.replace('"', '""') + '",'
    assert applied(spark, split_fields, [line]) == {line: ["1", text, ""]}


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            IntegerType(),
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "+1", " 1", "1\n", "1.0", "٣", ""],
        ),
        (
            DecimalType(18, 2),
            {
                "1.005": Decimal("1.01"),
                "-0.005": Decimal("-0.01"),
                "0.004" + "9" * 50: 0,
            },
            ["$99.00", "1e3", ".5", "1.", "9999999999999999.995"],
        ),
        (BooleanType(), {"TRUE": True, "fAlse": False}, ["yes", "t", "1"]),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2023-2-3", "2023-02-03 00:00:00"],
        ),
        (
            TimestampNTZType(),
            {"2023-03-12 00:30:00": datetime(2023, 3, 12, 0, 30)},
            ["2023-03-12", "2023-03-12T00:30:00", "2023-03-12 24:00:00"],
        ),
    ],
    ids=["int", "decimal", "boolean", "date", "timestamp"],
)
def test_parse_field_accepts_one_format_per_type(cluster, data_type, accepted, refused):
    parsed = applied(
        cluster, lambda text: parse_field(text, data_type), [*accepted, *refused]
    )
    assert parsed == accepted | dict.fromkeys(refused)


def test_malformed_lines_are_quarantined_with_location_and_reason(
    spark, tmp_path, output_dir
):
    reasons = {
        "": "empty line",
        '1,2,,,,,,,say "hi"': "invalid quoting",
        "1;2;;;;;;;": "1 fields instead of 9",
        "1,2,2023-02-30,,,,,,": "churn_date is not a valid date",
    }
    texts = ["a header", *reasons, '1,"",,,,,,," so, ""so"" "']
    file_metadata = {"file_id": 5, "file_name": "churn_events.csv"}
    lines = [
        file_metadata | {"line_id": n, "line_no": n, "line_text": text}
        for n, text in enumerate(texts, 1)
    ]
    load_churn_extract(spark, write_dataset(tmp_path, extract_lines=lines), output_dir)
    assert collect_rows(
        spark.table("raw.raw_churn_events"), "account_id", "feedback_text"
    ) == [(None, ' so, "so" ')]
    quarantined = collect_rows(
        spark.table("raw_quarantine.raw_churn_events"),
        "file_id",
        "line_no",
        "line_text",
        "reason",
    )
    assert quarantined == [
        (5, line_no, *entry) for line_no, entry in enumerate(reasons.items(), 2)
    ]


def test_extract_load_is_idempotent(spark, awkward_folder, output_dir):
    first, second = (
        collect_rows(load_raw_extracts(spark, awkward_folder, output_dir))
        for _ in range(2)
    )
    assert first == second
    for table, loaded, rejected, _ in second:
        assert spark.table(f"raw.{table}").count() == loaded
        assert spark.table(f"raw_quarantine.{table}").count() == rejected


@pytest.mark.parametrize("table", RAW_SCHEMAS)
def test_csv_round_trip_preserves_values_except_empty_strings(
    spark, awkward_folder, tmp_path, table
):
    original = read_table(spark, awkward_folder, table)
    assert_same_result(
        read_csv(spark, write_csv_files(awkward_folder, tmp_path), table),
        original.replace("", None),
    )


def test_line_endings_can_differ_between_files(spark, tmp_path):
    csv_dir = tmp_path / "churn_events.csv"
    csv_dir.mkdir()
    cases = list(
        product(
            ["\n", "\r\n"], ["so, long", "two\nlines", "two\r\nlines", "lone\rreturn"]
        )
    )
    for i, (line_ending, text) in enumerate(cases):
        lines = [
            CHURN_HEADER,
            "1,2,2023-01-31,,0,True,,,bye",
            f'2,2,,,,,,,"{text}"',
            "",
        ]
        (csv_dir / f"part [{i}] 100%.csv").write_bytes(line_ending.join(lines).encode())
    events = read_csv(spark, str(tmp_path), "raw_churn_events")
    assert collect_values(events, "feedback_text") == sorted(
        [text for _, text in cases] + ["bye"] * len(cases)
    )


@pytest.mark.parametrize(
    ("last_text", "is_split"), [("one line", True), ("two\r\nlines", False)]
)
def test_large_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, last_text, is_split
):
    lines = [
        CHURN_HEADER,
        *(f'{i},2,,,,,,,"a ""b"""' for i in range(2000)),
        f'0,2,,,,,,,"{last_text}"',
    ]
    (tmp_path / "churn_events.csv").write_bytes("\r\n".join(lines).encode())
    small_split_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": 8192}
    )
    events = read_csv(small_split_session, str(tmp_path), "raw_churn_events")
    assert collect_values(events, "feedback_text") == ['a "b"'] * 2000 + [last_text]
    assert (events.select(spark_partition_id()).distinct().count() > 4) == is_split


def test_all_extracts_are_parsed_in_one_scan(spark, awkward_folder):
    parsed = parse_extracts(
        read_table(spark, awkward_folder, "extract_lines"), list(RAW_SCHEMAS)
    )
    assert get_physical_plan(parsed).count("FileScan") == 1


@pytest.fixture
def undeclared(tmp_path) -> str:
    """Write extracts with edge-case names: one covering every type, one header-only, and one without a header."""
    files = {
        "Price List.csv": [
            "id,ID,is it,,reason,note",
            "007,120,TRUE,2024-02-29,2023-01-01,1",
            '7,120.00,true,"",2023-01-01 10:00:00, 2',
            "too,short",
            '1,2,true,,,say "hi"',
        ],
        "price_list.csv": ["lonely"],
        "headless.csv": [None, "1"],
    }
    lines = [
        (name, *line)
        for name, texts in files.items()
        for line in enumerate(texts, 1)
        if line[1]
    ]
    records = make_records(
        "line_id file_name line_no line_text",
        *((n, *line) for n, line in enumerate(lines)),
    )
    return write_dataset(tmp_path / "landed", extract_lines=records)


def test_single_value_widens_inferred_type_but_malformed_line_does_not(
    spark, undeclared
):
    assert [
        row[2:] for row in collect_rows(infer_extract_types(spark, undeclared))
    ] == [
        ("id", "bigint", 2),
        ("ID", "double", 2),
        ("is it", "boolean", 2),
        ("", "date", 1),
        ("reason", "timestamp", 2),
        ("note", "string", 2),
        ("lonely", "string", 0),
    ]


def test_undeclared_extracts_are_stored_with_inferred_types(
    spark, undeclared, output_dir
):
    assert [
        row[2:]
        for row in collect_rows(load_inferred_extracts(spark, undeclared, output_dir))
    ] == [
        ("id", "bigint", 2, 2, 0, 1, 7, None),
        ("ID", "double", 2, 2, 0, 1, 120, None),
        ("is it", "boolean", 2, 2, 0, 1, None, None),
        ("", "date", 2, 2, 1, 1, None, datetime(2024, 2, 29)),
        ("reason", "timestamp_ntz", 2, 2, 0, 2, None, datetime(2023, 1, 1, 10)),
        ("note", "string", 2, 2, 0, 2, None, None),
        ("lonely", "string", 0, 0, 0, 0, None, None),
    ]
    assert spark.table("raw.raw_price_list").columns == [
        "id",
        "ID_",
        "is_it",
        "_",
        "reason_",
        "note",
    ]
    rejected = collect_rows(
        spark.table("raw_quarantine.raw_price_list"), "line_no", "reason"
    )
    assert rejected == [(4, "2 fields instead of 6"), (5, "invalid quoting")]


@pytest.mark.parametrize(
    ("first_column", "record", "message"),
    [
        ("event_no", "1,2,,,,,,,", "CSV header does not conform"),
        ("churn_event_id", "1,2,,,$5,,,,", "MALFORMED_RECORD"),
    ],
)
def test_invalid_header_or_value_fails_load(
    spark, tmp_path, first_column, record, message
):
    header = ",".join([first_column, *RAW_SCHEMAS["raw_churn_events"].names[1:]])
    (tmp_path / "churn_events.csv").write_text(f"{header}\n{record}\n")
    with pytest.raises(Exception, match=message):
        read_csv(spark, str(tmp_path), "raw_churn_events").collect()
