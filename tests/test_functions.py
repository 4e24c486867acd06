import math
import sys
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from tallyard.functions import categories, clock, numeric, text
from tallyard.functions.draws import seeded_hash
from tallyard.runtime import create_local_dataframe
from tests.support import assert_rows_equal, frame, collect_sorted_rows

NAN, INF = math.nan, math.inf


def apply_to_values(spark, function, data_type, values):
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function("x")).collect()]


# Each case is (function, input type, {input: expected}). The malformed strings are synthetic.
CASES = {
    "currency": (
        text.parse_currency,
        "string",
        {
            "$187,230.85": 187230.85,
            "$ 1,5 ": 15,
            "-.5": -0.5,
            "7.": 7,
            "US$1": None,
            "$": None,
        }
        | {"1e3": None, "1.2.3": None, "NaN": None, "1\n": None, "١": None, None: None},
    ),
    "scientific": (
        lambda x: text.parse_decimal(x, exponent=True),
        "string",
        {" +1.5E-1 ": 0.15, "1e": None, "1d": None, "Infinity": None, "0x10": None},
    ),
    "integer": (
        text.parse_integer,
        "string",
        {" -7 ": -7, "1.0": None, str(2**63 - 1): 2**63 - 1, str(2**63): None},
    ),
    "coordinates": (
        lambda x: array(*text.split_coordinates(x)),
        "string",
        {"-9.5, -35.25": [-9.5, -35.25]}
        | dict.fromkeys(["1,2,3", "1,", "1", "1;2", "1,2e1", None], [None, None]),
    ),
    "path token": (
        lambda x: text.path_token(x, 2),
        "string",
        {"|a|b|c|d|": "b", "|a|b": "b", "|a|": "", "|a": None, None: None},
    ),
    "digits": (
        text.keep_digits,
        "string",
        {"city_103": "103", "city_١": "", None: None},
    ),
    "last digit": (
        text.last_digit,
        "string",
        {"Grade 4": 4, "0": 0, "Grade 4 ": None, "": None, "４": None, None: None},
    ),
    "missing tokens": (
        text.missing_to_null,
        "string",
        {"": None, "N/A": None, "na": "na", " ": " "},
    ),
    "glob": (
        lambda x: text.matches_glob(x, "a_?-*.csv"),
        "string",
        {"a_1-x.csv": True, "a_1-.csv": True, "ab1-x.csv": False, "A_1-x.csv": False},
    ),
    "finite": (
        numeric.finite_or_null,
        "double",
        {1.0: 1, NAN: None, INF: None, -INF: None},
    ),
    "not a number": (numeric.nan_to_null, "double", {NAN: None, INF: INF, None: None}),
    "flag": (
        numeric.is_nonzero,
        "double",
        {0.0: False, -2.0: True, NAN: None, None: None},
    ),
    "32 bits": (numeric.narrow_int, "bigint", {-(2**31): -(2**31), 2**31: None}),
    "threshold": (
        lambda x: numeric.threshold_label(x, 3),
        "int",
        {3: 0, 4: 1, None: None},
    ),
    "half even": (
        lambda x: numeric.round_half_even(x, 2),
        "double",
        {0.125: 0.12, 0.375: 0.38},
    ),
    "exact share": (
        lambda x: numeric.rounded_ratio(x, lit(20_000)),
        "bigint",
        {1: 0.0, 3: 0.0002, 5: 0.0002, 20_000: 1.0},
    ),
    "map": (
        lambda x: categories.map_values(x, {"a": 1, None: 2}),
        "string",
        {"a": 1, "A": None, None: 2},
    ),
    "replace": (
        lambda x: categories.replace_values(x, {"never": "0", "?": None}),
        "string",
        {"never": "0", "?": None, "2": "2", None: None},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_scalar_function(spark, case):
    function, data_type, expected = CASES[case]
    assert apply_to_values(spark, function, data_type, expected) == list(
        expected.values()
    )


def test_strip_text_removes_only_leading_and_trailing_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = "".join(
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    )
    padded = [f"{whitespace}a b{whitespace}", "\u200ba"]
    assert apply_to_values(spark, text.strip_text, "string", padded) == [
        "a b",
        "\u200ba",
    ]


def test_narrow_float_matches_numpy_float16(spark):
    float16_values = np.arange(0, 0x7C00, 37, dtype=np.uint16).view(np.float16)
    midpoints = (
        float16_values.astype(float)
        + np.nextafter(float16_values, np.float16(INF)).astype(float)
    ) / 2
    values = [
        *midpoints,
        *-midpoints,
        *np.nextafter(midpoints, INF),
        0.92,
        1e-9,
        65519.9,
        65520.0,
        -1e30,
        INF,
    ]
    with np.errstate(over="ignore"):
        expected = np.array(values).astype(np.float16).tolist()
    assert apply_to_values(
        spark, numeric.narrow_float, "double", [*values, NAN, None]
    ) == [*expected, None, None]


def test_correlation_is_null_for_zero_variance(spark):
    rows = [
        ("line", 1.0, 2.0),
        ("line", 2.0, 0.0),
        ("line", 9.0, None),
        ("one", 1.0, 1.0),
    ]
    rows += [("flat", 0.1, float(y)) for y in range(50)]
    grouped = frame(spark, "k string, x double, y double", rows).groupBy("k")
    assert_rows_equal(
        grouped.agg(numeric.correlation("x", "y")),
        [("line", -1.0), ("one", None), ("flat", None)],
    )


def test_ordered_categories_compare_by_level_after_parquet_round_trip(spark, tmp_path):
    years_df = frame(spark, "x string", [("9",), ("10",), (">20",), ("<1",), (None,)])
    years_df.select(categories.to_ordinal("x", ["9", "10", ">20"])).write.parquet(
        f"{tmp_path}/t"
    )
    ordinal_df = spark.read.parquet(f"{tmp_path}/t")
    assert collect_sorted_rows(
        ordinal_df.filter(categories.is_at_least_level(ordinal_df, "x", "10"))
    ) == [("10",), (">20",)]
    ranks_df = ordinal_df.select(categories.ordinal_rank(ordinal_df, "x"))
    assert_rows_equal(ranks_df, [(1,), (2,), (3,), (None,), (None,)])
    with pytest.raises(ValueError, match="not an ordered category"):
        categories.is_at_least_level(years_df, "x", "10")
    with pytest.raises(ValueError, match="not a level"):
        categories.is_at_least_level(ordinal_df, "x", "11")


@pytest.mark.parametrize(
    ("zone", "utc", "hour"),
    [
        ("Africa/Dar_es_Salaam", datetime(2024, 1, 1), datetime(2024, 1, 1, 3)),
        (
            "Africa/Dar_es_Salaam",
            datetime(2024, 3, 9, 23, 59, 59, 999999),
            datetime(2024, 3, 10, 2),
        ),
        (
            "Africa/Dar_es_Salaam",
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, 3, 10, 5),
        ),
        ("UTC", datetime(1969, 12, 31, 23, 59, 59, 500000), datetime(1969, 12, 31, 23)),
        ("Asia/Kathmandu", datetime(2024, 1, 1, 0, 20), datetime(2024, 1, 1, 6)),
    ],
)
def test_local_hours_ignore_session_time_zone(spark, zone, utc, hour):
    def to_hour_start_and_local_time(x):
        return array(
            clock.local_step_start(x, zone, 3600), clock.to_local_time(x, zone)
        )

    ((hour_start, local_time),) = apply_to_values(
        spark, to_hour_start_and_local_time, "timestamp_ntz", [utc]
    )
    assert hour_start == hour == local_time.replace(minute=0, second=0, microsecond=0)


def test_seeded_hash_distinguishes_null_positions(spark):
    df = frame(spark, "a int, b int", [(1, None), (None, 1), (None, None)])
    hashes_df = df.select(seeded_hash(["a", "b"], 1), seeded_hash(["a", "b"], 2))
    assert len({hash_value for row in hashes_df.collect() for hash_value in row}) == 6
