"""Tests for column expressions against hand-computed values and Python's standard parsers.

The malformed inputs in this module are synthetic.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from doorstep.functions import csv_text, geo, json_text, numbers, statuses, times
from tests.comparing import assert_same_rows, frame, collect_rows, parse_utc


@pytest.fixture
def check(awkward_session):
    def assert_expression_results(expression, cases: dict) -> None:
        input_df = frame(awkward_session, [(text,) for text in cases], "text string")
        assert dict(collect_rows(input_df.select("text", expression))) == cases

    return assert_expression_results


def test_parse_iso_timestamp(check):
    invalid = [
        None,
        "",
        "2025",
        "12:30",
        "n/a",
        "1741953900",
        "14/03/2025 18:05",
        "2025-02-30",
    ]
    invalid += [
        "0000-00-00 00:00:00",
        "2025-03-08T24:00:00Z",
        "2025-03-08\n",
        "\t2025-03-08",
    ]
    valid = {
        "2025-03-08": "2025-03-08",
        "2025-03-08T20:05:11Z": "2025-03-08 20:05:11",
        " 2025-03-09 02:30:00 ": "2025-03-09 02:30",
        "2025-03-08T20:05:11.250-03:30": "2025-03-08 23:35:11.250",
        "1969-12-31T23:59:59Z": "1969-12-31 23:59:59",
    }
    expected = dict.fromkeys(invalid) | {
        text: parse_utc(ts) for text, ts in valid.items()
    }
    check(times.parse_iso_timestamp("text"), expected)


def test_utc_day_before_and_after_epoch(check):
    expected = {
        "2025-03-08T00:10:00Z": date(2025, 3, 8),
        "1969-12-31 23:59:59.5": date(1969, 12, 31),
    }
    check(times.utc_day(times.parse_iso_timestamp("text")), expected)


def test_parse_day_first_timestamp_is_strict(check):
    invalid = [
        "5-10-2025 9:30",
        "31-02-2025 10:00",
        "05-10-2025",
        "05-10-2025 24:00",
        "soon",
    ]
    expected = dict.fromkeys(invalid) | {
        "05-10-2025 09:30": parse_utc("2025-10-05 09:30")
    }
    check(times.parse_day_first_timestamp("text"), expected)


def test_parse_file_timestamp_uses_only_first_match(check):
    expected = {
        "a_20250102_030405_20260101_000000.csv": parse_utc("2025-01-02 03:04:05"),
        "a_20251399_000000_20260101_000000.csv": None,
        "plain.csv": None,
    }
    check(times.parse_file_timestamp("text"), expected)


def test_parse_integer(check):
    invalid = ["12.5", "12.00", "1e3", " 7", "7\n", "n/a", "", "2147483648", "٣"]
    expected = dict.fromkeys(invalid) | {"12": 12, "+7": 7, "-012.0": -12}
    check(numbers.parse_integer("text", "int"), expected)


def test_parse_double(check):
    invalid = ["NaN", "Infinity", "1d", "0x1p3", " 1.5", "1,5", ".", ""]
    expected = dict.fromkeys(invalid) | {
        "-1.5": -1.5,
        "7": 7.0,
        ".5": 0.5,
        "1E-3": 0.001,
    }
    check(numbers.parse_double("text"), expected)


def test_order_and_event_status_mappings_differ(check):
    mapped_statuses = F.array(
        statuses.map_status("text", statuses.ORDER_STATUSES),
        statuses.map_status("text", statuses.EVENT_STATUSES),
    )
    expected = {
        " Complete ": ["delivered", "unknown"],
        "COMPLETED": ["unknown", "delivered"],
        "In Progress": ["pending", "unknown"],
        "canceled": ["cancelled", "cancelled"],
        "\tdelivered": ["unknown", "unknown"],
        None: ["unknown", "unknown"],
    }
    check(mapped_statuses, expected)


def test_great_circle_distance(spark):
    degree_m = geo.METRES_PER_DEGREE
    pairs = [
        (0.0, 179.5, 0.0, -179.5, degree_m),
        (89.5, 0.0, 89.5, 180.0, degree_m),
        (90.0, 0.0, -90.0, 0.0, math.pi * geo.EARTH_RADIUS_M),
        (None, 0.0, 0.0, 0.0, None),
    ]
    pairs_df = frame(
        spark, pairs, "a double, b double, c double, d double, metres double"
    )
    assert_same_rows(pairs_df.withColumn("metres", geo.distance_m(*"abcd")), pairs)


def test_approx_distance_matches_great_circle_at_short_range(spark):
    pairs = [(60.0, 179.999, 60.001, -179.999), (-33.0, -70.0, -33.002, -70.003)]
    pairs_df = frame(spark, pairs, "a double, b double, c double, d double")
    distances_df = pairs_df.select(
        geo.approx_distance_m(*"abcd"), geo.distance_m(*"abcd")
    )
    for approx_m, exact_m in collect_rows(distances_df):
        assert approx_m == pytest.approx(exact_m, abs=0.01)


def test_cell_keys_sort_by_row_then_column(spark):
    cells = [
        (row, column)
        for row in (-23_040, -1, 0, 23_040)
        for column in (-46_080, -1, 0, 5)
    ]
    keys_df = frame(spark, cells, "r int, c int").select(
        geo.cell_key("r", "c").alias("key")
    )
    assert (
        collect_rows(
            keys_df.orderBy("key").select(geo.cell_row("key"), geo.cell_column("key"))
        )
        == cells
    )


def test_json_validation_matches_python_parser(check):
    def reject_constant(constant: str):
        raise ValueError(constant)

    def classify_json(text: str) -> list[bool]:
        try:
            return [
                True,
                isinstance(json.loads(text, parse_constant=reject_constant), dict),
            ]
        except ValueError:
            return [False, False]

    rng = random.Random(1)
    valid_json = '{"a": -1.5e3, "b": [true, null, {"c": "x\\"\\u00e9"}], "d": {}}'
    texts = [
        '{"a":NaN}',
        '{"a":1,}',
        "{'a':1}",
        '{"a":01}',
        '{"a":1}]',
        '{"a":1},{"_seal":1}]',
    ]
    texts += [
        "",
        " ",
        "null",
        '""',
        "[]",
        "17",
        "{} {}",
        "{},{}",
        "\ufeff{}",
        '{"a":1,"a":2}',
    ]
    for _ in range(1_500):
        pos = rng.randrange(len(valid_json))
        replacement = rng.choice(["", *"{}[]\",:\\ \n\t0.e-'/"])
        texts.append(
            valid_json[:pos] + replacement + valid_json[pos + rng.randrange(3) :]
        )
    validity_flags = F.array(
        json_text.is_json_value("text"),
        json_text.parse_json_struct("text", ["a"]).isNotNull(),
    )
    check(validity_flags, {text: classify_json(text) for text in texts})


def test_json_integers_are_parsed_exactly(check):
    parsed = json_text.parse_json_struct("text", ["id"])
    expected = {
        '{"id": 9007199254740993.0}': 9_007_199_254_740_993,
        '{"x": {"id": 1.0}, "y": "2.5 \\" 3", "id": 9000016017.0}': 9_000_016_017,
        '{"id": "7"}': 7,
        '{"\\u0069d": 7}': 7,
        '{"id": 1e3}': None,
        '{"id": 7.5}': None,
        '{"ID": 7}': None,
        '{"id": 9223372036854775808}': None,
    }
    check(json_text.extract_typed_fields("text", parsed, {"id": "bigint"})[0], expected)


def test_csv_parsing_matches_python_reader(check):
    rng = random.Random(2)
    tokens = ["a", "é", " ", ",", ",", "\n", "\r\n", '"', '"', "\\"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(2_000)]
    texts.append('a,"' + 'x""\n' * 30_000 + '"\nb,c')
    expected = {
        text: [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        for text in texts
    }
    check(
        F.transform(csv_text.records("text"), lambda record: csv_text.cells(record)),
        expected,
    )
