"""Test column expressions on boundary values and edge cases."""

from collections import Counter
from datetime import UTC, date, datetime

from pyspark.sql.functions import array, col, md5, timestamp_micros

from hirestream.functions.constraints import is_uuid
from hirestream.functions.numbers import experience_range, score_range
from hirestream.functions.payloads import json_payload
from hirestream.functions.scoring import deterministic_randint, score
from hirestream.functions.times import SECOND, elapsed, utc_date, utc_week


def evaluate(spark, column, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = spark.createDataFrame(rows, schema).select(column).collect()
    return {value: row[0] for value, row in zip(inputs, results, strict=True)}


def test_score_ranges_truncate_toward_thirty(spark):
    expected = {
        9: 10,
        10: 10,
        11: 20,
        20: 20,
        21: 30,
        39: 30,
        40: 40,
        99: 90,
        100: 100,
        None: None,
    }
    expected[-(2**31)] = -2147483640
    assert evaluate(spark, score_range(col("x")), "x int", expected) == expected


def test_experience_ranges_truncate_toward_zero(spark):
    expected = {-3: -2, -1: 0, 0: 0, 1: 0, 2: 2, 11: 10, None: None}
    assert evaluate(spark, experience_range(col("x")), "x int", expected) == expected


def test_score_rule(spark):
    expected = {
        (0, 20, 0): 30,
        (5, 24, 0): 40,
        (5, 25, 0): 50,
        (5, 35, -5): 45,
        (5, 36, 5): 45,
        (13, 30, 0): 100,
        (2**31 - 1, 30, 5): 100,
        (None, 30, 0): None,
        (5, None, 0): None,
        (5, 30, None): None,
    }
    score_expr = score(col("years"), col("age"), col("noise"))
    assert (
        evaluate(spark, score_expr, "years int, age int, noise int", expected)
        == expected
    )


def test_deterministic_randint_draws_are_uniform_and_independent(spark):
    key = md5(col("id").cast("string"))
    pairs_df = spark.range(24_200).select(
        deterministic_randint(key, "experience", 0, 10),
        deterministic_randint(key, "noise", -5, 5),
    )
    counts = Counter(map(tuple, pairs_df.collect()))
    assert set(counts) == {
        (years, noise) for years in range(11) for noise in range(-5, 6)
    }
    chi_square = sum((count - 200) ** 2 / 200 for count in counts.values())
    assert chi_square < 174, "the 99.9% quantile for 120 degrees of freedom"


def test_utc_date_and_week_ignore_session_timezone(spark):
    expected = {
        datetime(2025, 3, 9, 23, 59, 59, 999999, UTC): [
            date(2025, 3, 9),
            date(2025, 3, 3),
        ],
        datetime(2025, 3, 10, tzinfo=UTC): [date(2025, 3, 10), date(2025, 3, 10)],
        datetime(1969, 12, 31, 12, tzinfo=UTC): [
            date(1969, 12, 31),
            date(1969, 12, 29),
        ],
    }
    assert (
        evaluate(spark, array(utc_date("t"), utc_week("t")), "t timestamp", expected)
        == expected
    )


def test_elapsed_time_is_floored(spark):
    expected = {(0, 1_999_999): 1, (900_000, 1_100_000): 0, (1, 0): -1}
    seconds = elapsed(timestamp_micros("a"), timestamp_micros("b"), SECOND)
    assert evaluate(spark, seconds, "a long, b long", expected) == expected


def test_is_uuid_requires_full_match(spark):
    uuid = "0a1b2c3d-0000-4000-8000-00000000abcd"
    expected = {
        uuid: True,
        uuid.upper(): True,
        f"{uuid}\n": False,
        f" {uuid}": False,
        uuid[1:]: False,
    }
    assert evaluate(spark, is_uuid(col("id")), "id string", expected) == expected


def test_json_payload_truncates_timestamps_to_milliseconds_and_optionally_drops_nulls(
    spark,
):
    timestamp = datetime(2025, 2, 3, 10, 11, 12, 345999, UTC)
    df = spark.createDataFrame([(timestamp, None)], "t timestamp, n int")
    with_nulls, without_nulls = df.select(
        json_payload("t", "n"), json_payload("t", "n", keep_nulls=False)
    ).first()
    assert with_nulls == '{"t":"2025-02-03T10:11:12.345Z","n":null}'
    assert without_nulls == '{"t":"2025-02-03T10:11:12.345Z"}'
