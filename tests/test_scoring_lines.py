"""Tests for scoring input validation. All lines are synthetic, many deliberately malformed."""

from datetime import datetime

import pandas as pd
import pytest

from staycurve.functions.text import format_money
from staycurve.plans.scoring import scoring_file_ingest
from staycurve.schemas import FEATURE_TABLE_SCHEMA
from staycurve.sources.scoring_lines import parse_lines
from tests.made_up import record
from tests.support import settings, to_spark

VALID_FIELD_CASES = [
    ("restaurant_id", "-9223372036854775808", -(2**63)),
    ("restaurant_id", "9007199254740993.0", 2**53 + 1),
    ("has_club", '"007"', 7),
    ("has_club", '""', None),
    ("mrr", "-1.5E+3", -1500.0),
    ("mrr", "1e-999", 0.0),
    ("fantasy_name", " null\\", " null\\"),
    ("fantasy_name", '"a,""b"",\nc\\"', 'a,"b",\nc\\'),
    ("fantasy_name", '"' + 'é""' * 20_000 + '"', 'é"' * 20_000),
    ("created_at", "2024-03-10 02:30:00.5", datetime(2024, 3, 10, 2, 30, 0, 500_000)),
]
INVALID_FIELD_VALUES = {
    "restaurant_id": ["9223372036854775808", "1e3", "x"],
    "has_club": ["2147483648", "1.5", "1.00", "+1", " 1", "1\n", "١", "true"],
    "mrr": ["inf", "NaN", "1e999", '"1,5"', ".5", "1.", "1d", "0x1p3", "1 "],
    "created_at": [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.1234567",
        "2024-1-01 00:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01",
    ],
}
REJECTED_LINES = {
    **{
        record(**{name: text}): f"invalid {name}"
        for name in INVALID_FIELD_VALUES
        for text in INVALID_FIELD_VALUES[name]
    },
    record(fantasy_name='a"b'): "stray quote",
    record(fantasy_name='"a"b'): "stray quote",
    record(fantasy_name='"cut off'): "stray quote",
    record() + ',"': "stray quote",
    record() + ",": "wrong number of fields",
    record()[:-1]: "wrong number of fields",
    " ": "wrong number of fields",
    record(restaurant_id='""'): "missing restaurant_id",
}
SKIPPED_LINES = ["", ",".join(FEATURE_TABLE_SCHEMA), 'restaurant_id,"']


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [
        *(record(**{name: text}) for name, text, _ in VALID_FIELD_CASES),
        *REJECTED_LINES,
        *SKIPPED_LINES,
    ]
    rows = parse_lines(to_spark(spark, pd.DataFrame({"line": lines}))).collect()
    return {row.line: row for row in rows}


@pytest.mark.parametrize(
    ("name", "text", "value"), VALID_FIELD_CASES, ids=range(len(VALID_FIELD_CASES))
)
def test_valid_fields(parsed, name, text, value):
    row = parsed[record(**{name: text})]
    assert (row.status, row.reason, row[name]) == ("valid", None, value)


@pytest.mark.parametrize("line", REJECTED_LINES)
def test_rejected_lines(parsed, line):
    assert (parsed[line].status, parsed[line].reason) == (
        "rejected",
        REJECTED_LINES[line],
    )


def test_skipped_lines(parsed):
    assert {parsed[line].status for line in SKIPPED_LINES} == {"skipped"}


def test_ingest_accounts_for_every_line(spark, awkward_data, tmp_path):
    scoring_file_ingest(spark, awkward_data, output_dir=str(tmp_path))
    records, rejected = (
        pd.read_parquet(tmp_path / name) for name in ("records", "rejected")
    )
    assert sorted([*records.line_id, *rejected.line_id]) == list(range(2, 14))
    assert set(rejected.file_name) == {"a.csv"} and rejected.reason.notna().all()


def test_csv_line_ids_are_sequential_across_partitions(spark, tmp_path):
    for file_name, ids in (("a.csv", range(2, 400)), ("b.csv", range(401, 450))):
        lines = [
            ",".join(FEATURE_TABLE_SCHEMA),
            *(record(restaurant_id=str(key)) for key in ids),
        ]
        (tmp_path / file_name).write_text("\r\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        records = scoring_file_ingest(
            spark, "no tables here", files=str(tmp_path)
        ).collect()
    assert len(records) == 447 and all(
        row.line_id == row.restaurant_id for row in records
    )


def test_format_money_rounds_from_exact_binary_value(spark):
    amounts = [
        1234.125,
        2.675,
        0.005,
        0.375,
        -0.001,
        0.995,
        99.999,
        1e15 + 0.125,
        1e23,
        None,
    ]
    formatted_df = to_spark(spark, pd.DataFrame({"amount": amounts})).select(
        format_money("amount", "R$")
    )
    assert [text for (text,) in formatted_df.collect()] == [
        *(f"R${x:.2f}" for x in amounts[:-1]),
        None,
    ]
