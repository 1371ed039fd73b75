import math
from datetime import date, datetime
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfrank.functions.dates import epoch_ms_to_date, parse_date, in_date_range
from shelfrank.functions.numbers import clip, parse_digits, is_finite, parse_integer
from shelfrank.functions.vectors import direction, dot, is_nonzero_vector
from shelfrank.operators.events import DateRange


def evaluate(spark, expression, values, value_type) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"x {value_type}")
    return [result for [result] in df.select(expression).collect()]


def test_dates_parse_with_and_without_padding():
    assert parse_date("2015-5-3") == parse_date("2015-05-03") == date(2015, 5, 3)
    with pytest.raises(ValueError):
        parse_date("2015-13-1")
    with pytest.raises(ValueError, match="holds no day"):
        DateRange("2015-5-18", "2015-5-3")


@pytest.mark.parametrize(
    "zone", ["UTC", "America/Sao_Paulo", "Asia/Kathmandu", "Europe/Berlin"]
)
def test_dates_respect_time_zone_across_dst_transitions(spark, zone):
    start_date = date(2015, 10, 18)
    end_date = date(2015, 10, 25)
    quarter_hours = range(1_444_953_600_000, 1_445_990_400_000, 900_000)
    timestamps_ms = [
        -1,
        *(timestamp + delta for timestamp in quarter_hours for delta in (-1, 0)),
    ]
    expected_dates = [
        datetime.fromtimestamp(ms // 1000, ZoneInfo(zone)).date()
        for ms in timestamps_ms
    ]
    assert (
        evaluate(spark, epoch_ms_to_date("x", zone), timestamps_ms, "bigint")
        == expected_dates
    )
    in_range = evaluate(
        spark, in_date_range("x", start_date, end_date, zone), timestamps_ms, "bigint"
    )
    assert in_range == [start_date <= day <= end_date for day in expected_dates]


def test_is_finite_rejects_infinity_and_nan(spark):
    values = [0.0, -1e308, math.inf, -math.inf, math.nan, None]
    assert evaluate(spark, is_finite("x"), values, "double") == [
        True,
        True,
        *[False] * 3,
        None,
    ]


def test_clip_preserves_null(spark):
    clipped = evaluate(
        spark, clip(col("x"), 0.1, 1.0), [-3.0, 0.5, 7.0, None], "double"
    )
    assert clipped == [0.1, 0.5, 1.0, None]


def test_parse_integer_preserves_precision(spark):
    cases = {
        "17": 17,
        "17850.0": 17850,
        "-4": -4,
        "1E3": 1000,
        "9007199254740993": 2**53 + 1,
    }
    cases |= dict.fromkeys(["2.5", "tbc", "-", "", "NaN", "9" * 19, "1e400", None])
    assert evaluate(spark, parse_integer("x"), cases, "string") == list(cases.values())


def test_parse_digits_accepts_only_ascii_digits_with_optional_space_padding(spark):
    cases = {"0123": 123, " 123  ": 123, "9" * 18: 10**18 - 1}
    cases |= dict.fromkeys(
        ["123A", "-1", "1 2", "123\n", "\t1", "\N{ARABIC-INDIC DIGIT ONE}", ""]
    )
    assert evaluate(spark, parse_digits("x"), cases, "string") == list(cases.values())


@pytest.mark.parametrize("length", [3, 150])
def test_dot_product_uses_double_precision(spark, length):
    vector = [float(value) for value in np.float32([0.1, 1e4, -0.3] * (length // 3))]
    squared_norms = evaluate(
        spark, dot("x", "x", length), [None, vector, None], "array<float>"
    )
    assert squared_norms == [
        None,
        pytest.approx(np.dot(vector, vector), rel=1e-15),
        None,
    ]


def test_normalization_is_scale_invariant_and_zero_vectors_are_detected(spark):
    vectors = [[3.0, -4.0], [21.0, -28.0], [0.0, -0.0]]
    first, second, _ = evaluate(spark, direction("x"), vectors, "array<float>")
    assert first == second == pytest.approx([0.6, -0.8])
    assert evaluate(spark, is_nonzero_vector("x"), vectors, "array<float>") == [
        True,
        True,
        False,
    ]
