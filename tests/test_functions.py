"""Test column functions on edge cases, and against pure Python results on generated inputs."""

import hashlib
import json
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionmart.functions import casts, dates, keys, numbers, records, text
from sessionmart.functions.time_formats import detect_timestamp
from sessionmart.models import rules
from sessionmart.sources.seeds import literal_table

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)


def evaluate(spark, column, inputs, schema="v string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        result
        for (result,) in literal_table(spark, rows, schema).select(column).collect()
    ]


def assert_maps(spark, column, cases, schema="v string"):
    assert (
        dict(zip(cases, evaluate(spark, column, cases, schema), strict=True)) == cases
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_timestamp_and_date_casts_accept_only_iso_and_drop_time_zones(any_mode):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-01 10:05 ": datetime(2024, 3, 1, 10, 5),
        "2024-03-01T10:05Z": datetime(2024, 3, 1, 10, 5),
        "2024-03-01T10:05:06-05:00": datetime(2024, 3, 1, 10, 5, 6),
        "2024-03-01T23:59:59.999999999": datetime(2024, 3, 1, 23, 59, 59, 999999),
        "2018-11-04T00:30:00": datetime(2018, 11, 4, 0, 30),
        "1582-10-10": datetime(1582, 10, 10),
        "9999-12-31T23:59:59": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid_inputs = [
        *(
            None,
            "",
            "2024",
            "2024-03",
            "2023-02-29",
            "0000-01-01",
            "2024-3-1",
            "2024-03-01Z",
            "2024-03-01 junk",
        ),
        *(
            "2024-03-01T10",
            "2024-03-01T24:00",
            "2024-03-01T10:00:60",
            "2024-03-01  10:00",
            "2024-03-01t10:00",
        ),
        *(
            "2024-03-01T10:00:00.",
            "2024-03-01T10:00:00.1234567890",
            "\t2024-03-01",
            "2024-03-01\n",
            "２０２４-03-01",
        ),
    ]
    assert_maps(
        any_mode, casts.safe_timestamp("v"), valid_cases | dict.fromkeys(invalid_inputs)
    )
    assert_maps(
        any_mode,
        casts.safe_date("v"),
        {"2024-03-01T23:30-05:00": date(2024, 3, 1), "0001-01-01": date.min},
    )


def test_safe_integer_rounds_half_away_from_zero_and_returns_null_on_overflow(any_mode):
    valid_cases = {
        "+7": 7,
        " 12.5 ": 13,
        "-2.5": -3,
        ".4": 0,
        "5.": 5,
        "1.2E3": 1200,
        "0e99": 0,
        "1e-999999999": 0,
        "0" * 50 + "1": 1,
        "0.4" + "9" * 60: 0,
        "9223372036854775807.4": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "e3",
        "1e",
        "NaN",
        "1,000",
        "95s",
        "1d",
        "\t1",
        "٣",
    ]
    overflow_inputs = ["9223372036854775807.5", "1e999999999"]
    assert_maps(
        any_mode,
        casts.safe_integer("v"),
        valid_cases | dict.fromkeys(invalid_inputs + overflow_inputs),
    )


def test_safe_decimal_checks_overflow_after_rounding(any_mode):
    cases = {
        "512.005": Decimal("512.01"),
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "$3": None,
    }
    assert_maps(any_mode, casts.safe_decimal("v"), cases)


@few_examples
@given(st.lists(st.decimals(-(10**7), 10**7, places=4), min_size=1))
def test_safe_decimal_matches_python_half_up_rounding(spark, values):
    expected = [value.quantize(Decimal("0.01"), ROUND_HALF_UP) for value in values]
    assert (
        evaluate(spark, casts.safe_decimal("v"), [f"{value:e}" for value in values])
        == expected
    )


def test_safe_boolean_accepts_only_true_and_false(spark):
    assert_maps(
        spark,
        casts.safe_boolean("v"),
        {" TRUE ": True, "False": False, "yes": None, "1": None, None: None},
    )


def test_title_case_starts_words_after_most_punctuation(spark):
    cases = {
        "vel-tor O'ZAN": "Vel-Tor O'zan",
        "a.b_c/d(e)f\tg": "A.B_C/D(E)F\tG",
        "a=b`c 1st": "A=b`c 1st",
        "élan ÉLAN": "Élan élan",
        "ΩΣ İZ 🎙X--": "Ως İz 🎙x--",
        "": "",
        None: None,
    }
    assert_maps(spark, text.title_case("v"), cases)


def test_only_spaces_are_trimmed_and_only_null_takes_a_default(spark):
    assert_maps(
        spark, text.blank_to_null("v"), {"  ": None, " a ": "a", "\t": "\t", None: None}
    )
    assert_maps(
        spark,
        text.normalize_label("v", "unknown"),
        {" PRO": " pro", "": "", None: "unknown"},
    )


def test_surrogate_keys_hash_input_without_normalizing(spark):
    def md5(value: str) -> str:
        return hashlib.md5(value.encode()).hexdigest()

    schema = "a string, b string"
    cases = {("é ", "B"): md5("é -B"), ("", None): md5(f"-{keys.NULL_TOKEN}")}
    assert_maps(spark, keys.surrogate_key("a", "b"), cases, schema)
    assert_maps(spark, keys.nullable_surrogate_key("v"), {None: None, "": md5("")})
    null_as_empty_key = keys.surrogate_key("v", algorithm="sha256", null_token="")
    assert_maps(spark, null_as_empty_key, {None: hashlib.sha256(b"").hexdigest()})


def test_seconds_between_counts_boundaries_and_ignores_dst(spark):
    cases = {
        ("2024-01-01T00:00:00.9", "2024-01-01T00:00:01.1"): 1,
        ("1969-12-31T23:59:59.5", "1970-01-01T00:00:00.4"): 1,
        ("2018-11-04T00:30", "2018-11-04T01:30"): 3600,
        ("2024-01-02", "2024-01-01"): -86400,
        ("2024-01-01", None): None,
    }
    elapsed = dates.seconds_between(
        casts.safe_timestamp("a"), casts.safe_timestamp("b")
    )
    assert_maps(spark, elapsed, cases, "a string, b string")


def test_month_formats_pad_years_to_four_digits(spark):
    timestamp = casts.safe_timestamp("v")
    cases = {"0987-03-04": "0987-03", "2024-12-31T23:59": "2024-12", None: None}
    assert_maps(spark, dates.year_month(timestamp), cases)
    assert_maps(spark, dates.format_month_index(dates.month_index(timestamp)), cases)


def test_rounded_ratio_avoids_double_rounding(any_mode):
    cases = {
        (Decimal("49999999999.99"), 10**12): Decimal("0.0"),
        (Decimal("-0.10"), 2): Decimal("-0.1"),
        (Decimal("1.00"), 0): None,
        (None, 3): None,
    }
    assert_maps(
        any_mode, numbers.rounded_ratio("a", "b", 1), cases, "a decimal(30,2), b bigint"
    )


@few_examples
@given(st.lists(st.tuples(st.integers(0, 10**22), st.integers(1, 10**12)), min_size=1))
def test_rounded_ratio_matches_exact_fraction_arithmetic(spark, pairs):
    expected = [
        Decimal(int(Fraction(cents, count) + Fraction(1, 2))).scaleb(-2)
        for cents, count in pairs
    ]
    inputs = [(Decimal(cents).scaleb(-2), count) for cents, count in pairs]
    assert (
        evaluate(
            spark,
            numbers.rounded_ratio("a", "b", 2),
            inputs,
            "a decimal(30,2), b bigint",
        )
        == expected
    )


def test_duration_bucket_and_plan_tier_edge_cases(spark):
    buckets = {
        None: "short",
        -1: "short",
        599: "short",
        600: "medium",
        3599: "medium",
        3600: "long",
    }
    assert_maps(spark, rules.duration_bucket("v"), buckets, "v bigint")
    tiers = {"enterprise": "Tier 1", "standard": "Tier 4", " pro": "Free", None: "Free"}
    assert_maps(spark, rules.plan_tier("v"), tiers)


def test_csv_lines_must_be_well_formed(spark):
    # The malformed lines are synthetic test data.
    cases = {
        'a,"b,""c""",\\': ["a", 'b,"c"', "\\"],
        ',"", ': [None, "", " "],
        ",,": [None, None, None],
        'a,"b\rb",c': ["a", "b\rb", "c"],
        **dict.fromkeys(["a,b\rb,c", "a,b,c\r", 'a,b,"c"\r', "a,b\nb,c"]),
        f'a,"{"x" * 30_000 + chr(34) * 20_000}",c': [
            "a",
            "x" * 30_000 + '"' * 10_000,
            "c",
        ],
        **dict.fromkeys(["a,b", "a,b,c,", 'a,"b,c', 'a,b"b,c', 'a,"b" ,c', 'a, "b",c']),
    }
    assert_maps(spark, records.parse_csv_fields("v", 3), cases)


@few_examples
@given(
    st.lists(
        st.lists(st.none() | st.text('a ,"\\é'), min_size=3, max_size=3), min_size=1
    )
)
def test_csv_round_trip(spark, rows):
    def quote_field(field: str | None) -> str:
        return "" if field is None else '"' + field.replace('"', '""') + '"'

    assert (
        evaluate(
            spark,
            records.parse_csv_fields("v", 3),
            [",".join(map(quote_field, row)) for row in rows],
        )
        == rows
    )


def test_json_lines_must_be_exactly_one_object(any_mode):
    # The malformed lines are synthetic test data.
    valid_cases = {
        '{"b":"\\u00e9\\n","x":{"a":1},"a":""}': ["", "é\n"],
        ' {"a":false,"b":[1.5,{"c":null}]} ': ["false", '[1.5,{"c":null}]'],
        '{"a":1.50,"b":-1e3}': ["1.50", "-1e3"],
        '{"a":"1\\": 2.0","b":0.10,"c":[7]}': ['1": 2.0', "0.10"],
        '{"a":"first","a":"last","b":"x","b":null}': ["last", None],
        '{"a":[1e3, "x"],"b":{"a": 1.50, "b": [1, 2]}}': [
            '[1e3, "x"]',
            '{"a": 1.50, "b": [1, 2]}',
        ],
        '{"a": [\t"]\\"\\u00e9", {} ] , "b" : -0 }': ['[\t"]\\"\\u00e9", {} ]', "-0"],
        f'{{"a":{"7" * 1200},"unknown":[{"9" * 1200}],"b":"[1, 2]"}}': [
            "7" * 1200,
            "[1, 2]",
        ],
        '{"A":"other case"}': [None, None],
        "{}": [None, None],
    }
    invalid_inputs = [
        "null",
        "5",
        '"a"',
        " ",
        '[{"a":"x"}]',
        '{"a":"x"',
        '{"a":"x"} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':1}",
    ]
    malformed_objects = [
        '{"a":NaN}',
        '{"a":01.5}',
        '{"a":1.}',
        '{"a":"x",}',
        '{"a":[1,]}',
        '{"a":[1}}',
        '{"a":-}',
        "{1:2}",
    ]
    assert_maps(
        any_mode,
        records.parse_json_fields("v", ["a", "b"]),
        valid_cases | dict.fromkeys(invalid_inputs + malformed_objects),
    )


@few_examples
@given(st.lists(st.lists(st.none() | st.text(), min_size=2, max_size=2), min_size=1))
def test_json_round_trip(spark, rows):
    lines = [json.dumps({"b": second, "a": first}) for first, second in rows]
    assert evaluate(spark, records.parse_json_fields("v", ["a", "b"]), lines) == rows


def test_detects_non_iso_timestamp_formats(any_mode):
    cases = {
        "1750000000": ("epoch_seconds", datetime(2025, 6, 15, 15, 6, 40), False),
        "1750000000123": (
            "epoch_milliseconds",
            datetime(2025, 6, 15, 15, 6, 40, 123000),
            False,
        ),
        "1750000000123456789": (
            "epoch_nanoseconds",
            datetime(2025, 6, 15, 15, 6, 40, 123456),
            False,
        ),
        "03/04/2025": ("month_day_year", datetime(2025, 3, 4), True),
        "04/04/2025 12:05 AM": ("month_day_year", datetime(2025, 4, 4, 0, 5), False),
        "25/04/2025 1:05:09 pm": (
            "day_month_year",
            datetime(2025, 4, 25, 13, 5, 9),
            False,
        ),
        "20250304": ("compact_date", datetime(2025, 3, 4), False),
        "\t2025/3/4 10:00:00.5 +0200": (
            "year_month_day",
            datetime(2025, 3, 4, 10, 0, 0, 500000),
            False,
        ),
        "Tue, 04 Mar 2025 10:00:00 GMT": (
            "day_month_name",
            datetime(2025, 3, 4, 10),
            False,
        ),
        "March 4, 2025": ("month_name_day", datetime(2025, 3, 4), False),
        "2025-02-30T10:00:00Z": ("impossible_date", None, False),
        "0000-00-00 00:00:00": ("impossible_date", None, False),
        "20240115103000": ("compact_date_time", datetime(2024, 1, 15, 10, 30), True),
        "202401151030": ("compact_date_time", datetime(2024, 1, 15, 10, 30), True),
        "20240115T103005Z": (
            "compact_date_time",
            datetime(2024, 1, 15, 10, 30, 5),
            False,
        ),
        "202413151030": (
            "epoch_milliseconds",
            datetime(1976, 5, 31, 17, 52, 31, 30000),
            False,
        ),
        "marzipan 5, 2024": ("unrecognised", None, False),
        "5 Sept 2024": ("day_month_name", datetime(2024, 9, 5), False),
        "2025": ("year_only", None, False),
        " ": ("blank", None, False),
        "2025-03-04 pending": ("unrecognised", None, False),
    }
    assert_maps(any_mode, detect_timestamp("v"), cases)


@few_examples
@given(
    st.lists(
        st.datetimes(datetime(1974, 1, 1), datetime(2200, 1, 1)),
        min_size=1,
        max_size=20,
    )
)
def test_detected_timestamps_round_trip(spark, timestamps):
    timestamps = [timestamp.replace(microsecond=0, fold=0) for timestamp in timestamps]
    formats = ["%m/%d/%Y %I:%M:%S %p", "%d.%m.%Y %H:%M:%S", "%d-%b-%Y %H:%M:%S"]
    inputs = [timestamp.strftime(fmt) for fmt in formats for timestamp in timestamps]
    inputs += [
        str(int((timestamp - datetime(1970, 1, 1)).total_seconds()))
        for timestamp in timestamps
    ]
    assert (
        evaluate(spark, detect_timestamp(F.col("v"))["recovered_at"], inputs)
        == timestamps * 4
    )
