"""Edge-case tests for scalar expressions. The malformed strings are synthetic."""

import math
from datetime import datetime

import pytest

from wickline.functions import numbers, times
from wickline.functions.risk import DEFAULT_RISK_THRESHOLDS, RiskLevels
from wickline.runtime import overridden


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, spark, foreign_session):
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def evaluate_expression(spark, expression, data_type, inputs):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return df.selectExpr(f"{expression} AS y").toArrow()["y"].to_pylist()


def parse_utc(text):
    return text and datetime.fromisoformat(f"{text}+00:00")


TIMESTAMP_PARSING_CASES = {
    times.iso_time: {
        "2024-01-01T00:00:59.999999999Z": "2024-01-01 00:00:59.999999",
        "2024-01-01T05:30:00.25+05:30": "2024-01-01 00:00:00.250",
        "1969-12-31T23:59:59.5Z": "1969-12-31 23:59:59.500",
        "2024-02-29T00:00:00-00:00": "2024-02-29 00:00:00",
        **dict.fromkeys(
            ["2023-02-29T00:00:00Z", "2024-01-01T24:00:00Z", "2024-01-01T00:00:60Z"]
        ),
        **dict.fromkeys(
            [
                "2024-01-01T00:00:00",
                "2024-01-01 00:00:00Z",
                "2024-01-01",
                "2024-1-1T0:0:0Z",
            ]
        ),
        **dict.fromkeys(["0000-01-01T00:00:00Z", "now", "", None]),
        **dict.fromkeys(
            [
                " 2024-01-01T00:00:00Z",
                "2024-01-01T00:00:00Z\n",
                "2024-01-01T00:00:00.1234567890Z",
            ]
        ),
    },
    times.plain_time: {
        "2021-03-14 02:30:04.64": "2021-03-14 02:30:04.640",
        "2021-01-04 00:01:04": "2021-01-04 00:01:04",
        **dict.fromkeys(
            [
                "2021-01-04T00:01:04",
                "2021-01-04 00:01:04Z",
                "2021-13-04 00:01:04",
                "2021-01-04",
                None,
            ]
        ),
    },
    times.heartbeat_time: {
        "2024-01-01 00:01:00.123456789 +0000 UTC m=+12.5": "2024-01-01 00:01:00.123456",
        "2024-01-01 00:01:00 +0000 UTC": "2024-01-01 00:01:00",
        "2023-12-31 19:01:00.25 -0500": "2024-01-01 00:01:00.250",
        "2024-01-01 05:46:00 +0545 m=+1": "2024-01-01 00:01:00",
        **dict.fromkeys(
            [
                "2024-01-01 00:01:00",
                "2024-01-01 00:01:00 +0000 CET",
                "2024-01-01T00:01:00Z",
            ]
        ),
        **dict.fromkeys(["unset", None]),
    },
}


@pytest.mark.parametrize(
    "read", TIMESTAMP_PARSING_CASES, ids=lambda parser: parser.__name__
)
def test_timestamps_are_parsed_strictly_and_truncated_to_microseconds(spark, read):
    assert evaluate_expression(
        spark, read("x"), "STRING", TIMESTAMP_PARSING_CASES[read]
    ) == [parse_utc(text) for text in TIMESTAMP_PARSING_CASES[read].values()]


def test_iso_timestamp_format_is_fixed_width(spark):
    timestamps = [
        "2021-03-14T02:30:00.000000+00:00",
        "1969-12-31T23:59:59.000001+00:00",
    ]
    assert (
        evaluate_expression(
            spark, times.format_iso_timestamp(times.iso_time("x")), "STRING", timestamps
        )
        == timestamps
    )


def test_bucket_start_rounds_down_before_and_after_epoch(spark):
    micros = [-1, 0, 59_999_999, 60_000_000]
    assert evaluate_expression(
        spark, times.bucket_start("timestamp_micros(x)"), "BIGINT", micros
    ) == [-60, 0, 0, 60]


def test_parse_double_accepts_only_finite_decimals(spark):
    cases = {
        " 1.5 ": 1.5,
        "-0": 0.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1.25E-2": 0.0125,
        "007": 7.0,
    }
    cases |= dict.fromkeys(["NaN", "Infinity", "1e999", "1,5", "", " ", None])
    cases |= dict.fromkeys(["--", "1d", "0x1p3", "1 2", "1e", ".", "\t1", "１"])
    assert evaluate_expression(
        spark, numbers.parse_double("x"), "STRING", cases
    ) == list(cases.values())


def test_fixed_point_has_no_separators_or_exponent(spark):
    values = [1234567.891, 1e-7, 2.675, 0.5]
    assert evaluate_expression(
        spark, numbers.format_fixed_point("x", 2), "DOUBLE", values
    ) == [f"{value:.2f}" for value in values]


def test_rate_is_zero_unless_duration_is_positive(spark):
    assert evaluate_expression(
        spark,
        numbers.rate_per_second("6", "x"),
        "DOUBLE",
        [3.0, 0.0, -1.0, math.nan, None],
    ) == [2, 0, 0, 0, 0]


def test_volatility_at_threshold_maps_to_lower_risk_level(spark):
    cases = {
        -0.001: "LOW",
        0.01: "LOW",
        0.010001: "MEDIUM",
        0.02: "MEDIUM",
        0.020001: "HIGH",
    }
    cases |= dict.fromkeys([None, math.nan])
    assert evaluate_expression(
        spark, DEFAULT_RISK_THRESHOLDS.signal("x"), "DOUBLE", cases
    ) == list(cases.values())


def test_out_of_order_thresholds_are_rejected():
    with pytest.raises(ValueError, match="threshold"):
        RiskLevels(medium=0.3, high=0.2)
