"""Unit tests for column expressions on individual values. The malformed inputs are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from switchback.functions import dates, geo, labels, parsing, sensors, units
from tests import brute_force
from tests.building import make_df
from tests.comparing import collect_rows, values
from tests.odd_files import EDGE_CASE_EXTENSIONS


def evaluate(spark, expression, inputs, sql_type="STRING") -> dict:
    """Evaluate `expression` with the inputs in column `v` and return a mapping from input to result."""
    input_df = make_df(spark, {"v": sql_type}, ({"v": value} for value in inputs))
    return {
        row["v"]: row["result"]
        for row in collect_rows(input_df.withColumn("result", expression))
    }


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"1": 1, " -2.5\t": -2.5, "+.5": 0.5, "5.": 5, "1E3": 1000}
    invalid = dict.fromkeys(
        [None, "", "abc", "NaN", "inf", "1e999", "1,5", "3m", "5d", "0x10", "1 2", "٣"]
    )
    assert evaluate(spark, parsing.parse_number("v"), {**valid, **invalid}) == {
        **valid,
        **invalid,
    }


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("019+-.eE df\n", max_size=5), min_size=100, max_size=200))
def test_parse_number_matches_reference_parser(spark, texts):
    assert evaluate(spark, parsing.parse_number("v"), texts) == {
        text: brute_force.parse_finite_float(text) for text in texts
    }


def test_mixed_format_timestamps_are_parsed_as_utc(spark):
    ten_am_utc = datetime(2024, 3, 10, 10)
    valid = {
        "2024-03-10T10:00:00Z": ten_am_utc,
        "\n 2024-03-10 10:00:00 ": ten_am_utc,
        "2024-03-10T12:00:00+02:00 ": ten_am_utc,
        "2024-03-10T04:30:00-05:30": ten_am_utc,
        "2024-03-10T10:00:00.1234569999Z": ten_am_utc.replace(microsecond=123456),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid_suffixes = [
        "",
        "T10:00",
        "T24:00:00",
        "T10:00:60",
        "T10:00:00+02:00Z",
        "T10:00:00+02",
        "T10:00:00 UTC",
        "T10:00:00+02:61",
    ]
    invalid = dict.fromkeys(
        [
            None,
            "",
            "now",
            "2023-02-29T10:00:00Z",
            *(f"2024-03-10{suffix}" for suffix in invalid_suffixes),
        ]
    )
    assert evaluate(spark, parsing.parse_utc_time("v"), {**valid, **invalid}) == {
        **valid,
        **invalid,
    }


def test_repair_timestamp_drops_only_positive_offset_followed_by_z(spark):
    texts = ["10:00:00+02:30Z", "10:00:00-02:00Z", "10:00:00+02:00"]
    assert list(evaluate(spark, parsing.repair_timestamp("v"), texts).values()) == [
        "10:00:00Z",
        *texts[1:],
    ]
    assert list(
        evaluate(spark, parsing.discarded_offset_minutes("v"), texts).values()
    ) == [150, None, None]


def test_invalid_utf8_decodes_to_null(spark):
    expected = {"été".encode(): "été", "été".encode("latin-1"): None}
    assert evaluate(spark, parsing.decode_utf8("v"), expected, "BINARY") == expected


def test_sensor_speed_uses_last_valid_grandchild_element(spark):
    def make_tag(text: str) -> str:
        return f"<x:velocity_smooth>{text}</x:velocity_smooth>"

    expected = {
        f"<d>{make_tag('5')}{make_tag('6')}{make_tag('bad')}{make_tag('1e999')}</d>": 6,
        f"<d>{make_tag('5')}</d>\n<e>\n{make_tag(' 7 ')}\n</e>": 7,
        '<d><avg_velocity_smooth_3s unit="m/s">4</avg_velocity_smooth_3s><note>a &amp; b</note></d>': 4,
        f"<d>{make_tag('<![CDATA[3]]>')}<!-- {make_tag('9')} --></d>": 3,
        f"<d a='/>' b=\">\"><e/><velocity_smooth />8{make_tag('2')}<{'n' * 1100}/></d>": 2,
        make_tag("9"): None,
        f"<d><lap>{make_tag('9')}</lap></d>": None,
        "<d><Velocity_Smooth>9</Velocity_Smooth></d>": None,
        "<velocity_smooth><other>9</other></velocity_smooth>": None,
        f"<d>{make_tag('9')}</d><cut": None,
        f"<d>{make_tag('9')}</e>": None,
        None: None,
    }
    assert evaluate(spark, sensors.sensor_speed("v"), expected) == expected


def test_sensor_speed_matches_reference_parser_on_fuzzed_xml(spark):
    valid_xml = '<x:d a="1"><!-- c --><t>5 &lt; 6</t><?p q?><![CDATA[z]]><x:velocity_smooth>64</x:velocity_smooth></x:d>'
    rng = random.Random(1)
    fuzz_tokens = [
        "",
        "<",
        ">",
        "&",
        '"',
        "/",
        "--",
        "]]>",
        "\x01",
        "\ufffe",
        "&#1;",
        "<!DOCTYPE d>",
        "<?xml version='1.0'?>",
        " a='2'",
    ]
    fragments = {
        valid_xml[:pos] + token + valid_xml[pos + rng.randrange(2) :]
        for pos in range(len(valid_xml))
        for token in fuzz_tokens
    }
    fragments |= set(EDGE_CASE_EXTENSIONS)
    expected = {
        text: brute_force.sensor_kmh(brute_force.parse_xml(f"<e>{text}</e>"))
        for text in fragments
    }
    readings_df = make_df(
        spark, {"v": "STRING"}, ({"v": text} for text in fragments)
    ).withColumn("raw", sensors.sensor_speed("v"))
    assert {
        row["v"]: row["kmh"]
        for row in collect_rows(
            readings_df.withColumn("kmh", sensors.speed_to_kmh("raw"))
        )
    } == expected


def test_speed_to_kmh_treats_values_below_50_as_metres_per_second(spark):
    expected = {49.9: 179.64, 50.0: 50, -1.0: -3.6}
    assert evaluate(
        spark, sensors.speed_to_kmh("v"), expected, "DOUBLE"
    ) == pytest.approx(expected)


def test_normalize_activity_requires_exact_label_match(spark):
    expected = {
        "Ride": "Road",
        "EBikeRide": "E-Bike",
        "ride": "ride",
        "Run ": "Run ",
        "": "Other",
        None: "Other",
    }
    assert evaluate(spark, labels.normalize_activity("v"), expected) == expected


def test_local_dates_follow_daylight_saving(spark):
    expected = {
        datetime(2024, 1, 15, 22, 59, 59, 999999): date(2024, 1, 15),
        datetime(2024, 1, 15, 23): date(2024, 1, 16),
        datetime(2024, 7, 15, 22): date(2024, 7, 16),
        datetime(1969, 12, 31, 12): date(1969, 12, 31),
        None: None,
    }
    assert evaluate(spark, dates.local_date("v"), expected, "TIMESTAMP") == expected


def test_local_date_rejects_malformed_time_zone():
    with pytest.raises(ValueError, match="time zone"):
        dates.local_date("v", "Europe/Paris')")


def test_ground_distance_is_planar_only_for_short_steps(spark):
    def compute_distance(*coordinates: float | None) -> float | None:
        sql_literals = (
            "DOUBLE(NULL)" if value is None else f"{value}D" for value in coordinates
        )
        return values(
            spark.range(1).withColumn("m", geo.ground_distance(*sql_literals)), "m"
        )[0]

    assert compute_distance(45.001, 5, 45, 5) == pytest.approx(111.3195, abs=1e-4)
    assert compute_distance(60, 5.1, 60.1, 5) == pytest.approx(
        111319.4908 * math.hypot(0.1, 0.05)
    )
    assert compute_distance(10, -179.9995, 10, 179.9995) == pytest.approx(
        brute_force.haversine((10, 0), (10, 0.001))
    )
    assert compute_distance(45, 5, None, 9) is None


def test_format_fixed_point_has_no_thousands_separator_or_exponent(spark):
    assert list(
        evaluate(
            spark, units.format_fixed_point("v", 1), [0, 12345678.26], "DOUBLE"
        ).values()
    ) == [
        "0.0",
        "12345678.3",
    ]
    assert evaluate(spark, units.format_fixed_point("v", 0), [1234.6], "DOUBLE") == {
        1234.6: "1235"
    }
