"""Tests for column functions, using explicit examples and property-based inputs."""

import math
import re
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.brute_force import f_upper_tail
from tests.helpers import FAST_SETTINGS, apply_column_function
from wattpanel.functions import (
    codes,
    distributions,
    formatting,
    geo,
    numbers,
    text,
    treatment,
)
from wattpanel.operators.small import create_summary_df

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
NUMBER_LIKE_PATTERN = (
    r"[ \t\xa0]?[+-]?0{0,2}[0-9]{0,20}\.?[05]{0,3}([eE][+-]?[0-9]{1,2})?[ \nd]?"
)
NUMBER_LIKE = st.lists(
    st.from_regex(NUMBER_LIKE_PATTERN, fullmatch=True), min_size=100, max_size=100
)


def assert_column_results(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, list(cases), data_type)))
        == cases
    )


def test_normalize_id_handles_numeric_formats(spark):
    equivalent_ids = [
        "12",
        "12.0",
        " 012 ",
        "1.20E+1",
        "\t12\xa0",
        "+12",
        "12.",
        "120e-1",
        ".12e2",
        "12\n",
    ]
    invalid_ids = [
        "12.5",
        "12d",
        "1,200",
        "nan",
        "",
        ".",
        "e1",
        "1e",
        "1 2",
        "0x1F",
        "\x0112",
        None,
    ]
    edge_cases = {
        "9223372036854775807": "9223372036854775807",
        "9.223372036854775807e18": "9223372036854775807",
        "-9223372036854775808.0": "-9223372036854775808",
        "9223372036854775808": None,
        "9007199254740993.0": "9007199254740993",
        "12." + "0" * 60 + "1": None,
        "0" * 60 + "7": "7",
        "-0": "0",
        "0e99999999999": "0",
        "1e99999999999": None,
        "1e-99999999999": None,
        "\N{ARABIC-INDIC DIGIT ONE}": None,
    }
    cases = (
        dict.fromkeys(equivalent_ids, "12") | dict.fromkeys(invalid_ids) | edge_cases
    )
    assert_column_results(spark, numbers.normalize_id, cases)


@FAST_SETTINGS
@given(NUMBER_LIKE)
def test_id_and_number_parsing_matches_decimal(spark, values):
    decimals = [
        Decimal(v.strip()) if NUMBER.fullmatch(v.strip()) else None for v in values
    ]
    is_bigint = [
        x is not None and x == int(x) and -(2**63) <= x < 2**63 for x in decimals
    ]
    ids = apply_column_function(spark, numbers.normalize_id, values)
    assert ids == [
        str(int(x)) if is_valid else None for x, is_valid in zip(decimals, is_bigint)
    ]
    assert apply_column_function(spark, numbers.normalize_id, ids) == ids
    floats = [None if x is None else float(x) for x in decimals]
    assert apply_column_function(spark, numbers.parse_number, values) == floats


def test_parse_number(spark):
    valid = {
        "1,234.5": 1234.5,
        " -3.00 ": -3,
        "1.5e+02": 150,
        "5.": 5,
        ".5": 0.5,
        ", 1,": 1,
        "0": 0,
    }
    invalid = [
        ".",
        "",
        "NA",
        "nan",
        "inf",
        "Infinity",
        "1d",
        "12 MW",
        "1e999",
        "0x1p3",
        None,
    ]
    assert_column_results(spark, numbers.parse_number, valid | dict.fromkeys(invalid))


def test_finite(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply_column_function(spark, numbers.finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_value_kind_and_leading_zero_detection(spark):
    cases = (
        dict.fromkeys(["7", " -07 ", "9223372036854775807"], "integer")
        | dict.fromkeys(["7.", " 1e3 ", "9223372036854775808"], "decimal")
        | dict.fromkeys(["1,234.5", ".", "W", "\t7", " ", "1e999", "1d"], "text")
    )
    assert_column_results(spark, numbers.value_kind, cases | {None: "missing"})
    assert_column_results(
        spark,
        numbers.has_leading_zero,
        {"0": False, "10": False, "007": True, " -01": True},
    )


def test_clean_name_trims_all_whitespace_and_clean_cell_trims_only_spaces(spark):
    wide_space = "\N{IDEOGRAPHIC SPACE}"
    names = {
        "\tDe Kalb\xa0 ": "DE KALB",
        f"peña{wide_space}": "PEÑA",
        " ": "",
        None: None,
    }
    assert_column_results(spark, text.clean_name, names)
    assert_column_results(
        spark, text.clean_cell, {" 01  ": "01", "a\t ": "a\t", "  ": None, None: None}
    )


def test_missing_tokens_match_exactly(spark):
    assert_column_results(
        spark,
        text.missing_to_null,
        {"NA": None, "": None, " NA": " NA", "na": "na", ".": "."},
    )


def test_zero_pad_and_keep_last_digits(spark):
    common_cases = {
        "1001": "01001",
        "": "00000",
        " 7 ": "00007",
        "-12": "00-12",
        None: None,
    }
    assert_column_results(
        spark,
        codes.zero_pad,
        common_cases | {"123456": "123456", "1001.0": "1001.0", "1\t": "00001"},
    )
    assert_column_results(
        spark,
        codes.keep_last_digits,
        common_cases | {"123456": "23456", "1\t": "0001\t"},
    )


def test_format_code(spark):
    cases = {
        1001.0: "01001",
        0.5: "00000",
        1.5: "00002",
        -0.0: "00000",
        123456.0: "123456",
    }
    invalid_cases = dict.fromkeys([-0.2, math.nan, math.inf, None])
    assert_column_results(spark, codes.format_code, cases | invalid_cases, "double")


def test_standardize_code_depends_on_column_type(spark):
    df = create_summary_df(
        spark, [(123456, "123456", "")], "number int, text string, blank string"
    )
    standardized = [codes.standardize_code(df, name) for name in ("number", "text")]
    composed = codes.compose_code("text", "text"), codes.compose_code("text", "blank")
    assert tuple(df.select(*standardized, *composed).first()) == (
        "123456",
        "23456",
        "123456" * 2,
        None,
    )


def test_treatment_variables(spark):
    index_cases = {0.0: 0.0, None: 0.0, 1.0: math.log(2), -1.0: None, -999.0: None}
    assert_column_results(spark, treatment.log_index, index_cases, "double")
    flag_cases = {2009: 0, 2010: 1, None: None}
    assert_column_results(
        spark, lambda year: treatment.post_flag(year, 2010), flag_cases, "int"
    )


def test_significance_stars_require_p_value_strictly_below_threshold(spark):
    cases = {0.009: "***", 0.01: "**", 0.05: "*", 0.1: "", None: ""}
    assert_column_results(spark, formatting.stars, cases, "double")


def test_format_percent_rounds_half_to_even(spark):
    cases = {125: "6.2%", 3: "0.2%", 7: "0.4%", 0: "0.0%", 2000: "100.0%"}
    assert_column_results(
        spark,
        lambda count: formatting.format_percent(count, lit(2000)),
        cases,
        "bigint",
    )
    assert_column_results(
        spark,
        lambda total: formatting.format_percent(lit(0), total),
        {0: None},
        "bigint",
    )


def test_tail_probabilities(spark):
    values = [0.0, 0.3, -1.96, 7.5]

    def approx_p_values(function):
        *p_values, null_result = apply_column_function(
            spark, function, [*values, None], "double"
        )
        assert null_result is None
        return pytest.approx(p_values, rel=1e-9)

    assert [math.erfc(abs(z) / 2**0.5) for z in values] == approx_p_values(
        distributions.normal_two_sided
    )
    cauchy_p_values = [1 - 2 * math.atan(abs(t)) / math.pi for t in values]
    assert cauchy_p_values == approx_p_values(
        lambda t: distributions.student_two_sided(t, lit(1))
    )
    f_p_values = [f_upper_tail(abs(f), 8, 40) for f in values]
    assert f_p_values == approx_p_values(
        lambda f: distributions.f_upper_tail(F.abs(f), lit(8), lit(40))
    )


def test_is_position_validates_coordinates(spark):
    cases = {0.0: False, 90.0: True, -90.5: False, math.nan: False, None: None}
    assert_column_results(
        spark, lambda latitude: geo.is_position(lit(0.0), latitude), cases, "double"
    )
