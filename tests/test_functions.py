"""Tests for the column expressions, using synthetic and deliberately malformed cell values."""

from __future__ import annotations

import random
import sys
import unicodedata
from datetime import date, datetime
from itertools import groupby, permutations

import pytest
from pyspark.sql.functions import col, lit, regexp_replace, year

from fleetmill.functions import dates, equipment, headers, numbers, periods, text
from fleetmill.settings import YearRange
from tests.building import session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    """Yield a helper asserting that an expression maps each input to its expected value, with ANSI mode on and off."""

    def check_cases(expression, cases: dict) -> None:
        df = spark.createDataFrame([(cell,) for cell in cases], "cell string")
        assert dict(df.select("cell", expression(col("cell"))).collect()) == cases

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield check_cases


def test_fold_accents(check):
    cases = {
        "Caña": "Cana",
        "camio\N{COMBINING ACUTE ACCENT}n": "camion",
        "ø": "ø",
        "Ǟέй": "Aεи",
        "": "",
        None: None,
    }
    check(text.fold_accents, cases)


def test_whitespace_pattern_matches_whitespace_chars(spark):
    all_chars = "".join(chr(code_point) for code_point in range(1, 0xD800))
    actual = (
        spark.range(1)
        .select(regexp_replace(lit(all_chars), f"[^{text.WHITESPACE_PATTERN}]", ""))
        .first()[0]
    )
    assert actual == text.WHITESPACE_CHARS


def test_code_normalization(check):
    check(
        text.normalize_class,
        {" pmm1\t": "PMM1", "\xa0Móvil Sur\n": "MÓVIL SUR", " ": "", None: None},
    )
    check(text.standard_code, {"motor ": "MOTOR", "\N{EM SPACE}": None, "": None})


def test_equipment_key(check):
    check(
        equipment.equipment_key,
        {
            **dict.fromkeys(
                ["TM-101", "tm_101", " TM\xa0101 ", "101.0", "Tm-101-Ñ", "101\n"], "101"
            ),
            **{
                "tm101": "TM101",
                "t_12": "T12",
                "ABC-123": "ABC",
                "12.0": "120",
                "T-00-04": "T0004",
                "(7)": "7",
            },
            **{
                "Tractomula 101": "TRACTOMULA",
                "camión 7": "CAMION",
                "Mula 100021 (caña)": "100021",
                "maß": "MASS",
            },
            **{"# ?": "#?", "ø": "Ø", "--": "", "": "", None: ""},
        },
    )


def compute_expected_key(code: str) -> str:
    normalized = "".join(
        c for c in unicodedata.normalize("NFD", code) if unicodedata.category(c) != "Mn"
    ).upper()
    tokens = [
        "".join(chars)
        for is_alnum, chars in groupby(
            normalized, lambda c: c.isascii() and c.isalnum()
        )
        if is_alnum
    ]
    candidates = sorted(
        (token for token in tokens if len(token) >= 3), key=len, reverse=True
    )
    return "".join(
        candidates[:1]
        or tokens
        or [c for c in normalized if c not in f"{text.WHITESPACE_CHARS}_-"]
    )


def test_equipment_key_matches_reference_on_random_codes(check):
    rng = random.Random(1)
    alphabet = "aTM0019 -_./#\t\n\xa0ñÉßıø\N{COMBINING TILDE}\N{KELVIN SIGN}\N{TRACTOR}\N{ARABIC-INDIC DIGIT ONE}"
    codes = {"".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(5000)}
    check(equipment.equipment_key, {code: compute_expected_key(code) for code in codes})


def test_long_cells_are_not_truncated(check):
    check(
        equipment.equipment_key,
        {
            "a-" * 50_000 + "77777": "77777",
            "é " * 50_000 + "cola": "COLA",
            "#" * 50_000: "#" * 50_000,
        },
    )
    check(
        numbers.to_number,
        {" " * 50_000 + "0" * 50_000 + "7": 7.0, "1" * 50_000 + "x": None},
    )
    check(
        dates.parse_date,
        {
            " " * 50_000 + "3/4/2021": datetime(2021, 4, 3),
            "3/4/2021" + " " * 50_000 + "x": None,
        },
    )


def test_truck_number(check):
    check(
        equipment.truck_number,
        {
            "TM007": "007",
            "123-456": "123",
            "12 3456 789": "3456",
            "T-00-04": None,
            None: None,
        },
    )


def test_number_parsing(check):
    valid_cases = {
        "30.5": 30.5,
        ".5": 0.5,
        "+30.": 30.0,
        "1e3": 1000.0,
        "\xa0-4 ": -4.0,
        "1e300": 1e300,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        "",
        ".",
        "1,5",
        "1d",
        "2f",
        "0x1p3",
        "inf",
        "NaN",
        "1e999",
        "-1e999",
        "1 2",
        "e5",
        "\N{ARABIC-INDIC DIGIT ONE}",
        None,
    ]
    check(numbers.to_number, valid_cases | dict.fromkeys(invalid_inputs))
    check(
        numbers.to_whole_number,
        {
            "3.0": 3,
            "-2": -2,
            "2e3": 2000,
            "999999999": 999999999,
            "1e9": None,
            "3.5": None,
            "1e999": None,
        },
    )


def test_offsetting_values_sum_to_exactly_zero_in_any_order(spark):
    orderings = list(permutations([30.1, 10.2, -40.3, 0.07, -0.07]))
    df = spark.createDataFrame(
        [
            (group_id, value)
            for group_id, values in enumerate(orderings)
            for value in values
        ],
        "no int, t double",
    )
    assert {row[1] for row in df.groupBy("no").agg(numbers.total("t")).collect()} == {
        0.0
    }


def test_decimal_sum_preserves_extreme_magnitudes(spark):
    df = spark.createDataFrame(
        [(1, sys.float_info.max), (1, 1.0), (2, 1e-12), (3, None)], "no int, t double"
    )
    assert dict(df.groupBy("no").agg(numbers.decimal_sum("t")).collect()) == {
        1: sys.float_info.max,
        2: 1e-12,
        3: None,
    }


def test_parse_date(check):
    april_3_inputs = [
        "3/4/2021",
        "03.04.2021",
        "3-4-2021",
        "2021-04-03",
        " 2021-4-3\xa0",
        "3/4/2021 0:00\n",
    ]
    invalid_inputs = [
        "31/02/2021",
        "04/25/2022",
        "03/04/21",
        "44289",
        "31.12.9999",
        "31/12/1677",
        "1/1/2262",
        "3/4.2021",
        "2021/4/3",
        "3/4/2021 24:00",
        "3/4/2021 7:5",
        "3/4/2021 23:59:60",
        "3/4/2021  7:05",
        "2021-04-03T07:05",
        "0/1/2021",
        "--",
        "",
        None,
    ]
    edge_cases = {
        "29/2/2020 7:05:09": datetime(2020, 2, 29, 7, 5, 9),
        "15/10/2017 0:30": datetime(2017, 10, 15, 0, 30),
        "1/1/1678": datetime(1678, 1, 1),
        "2261-12-31 23:59": datetime(2261, 12, 31, 23, 59),
    }
    check(
        dates.parse_date,
        dict.fromkeys(april_3_inputs, datetime(2021, 4, 3))
        | dict.fromkeys(invalid_inputs)
        | edge_cases,
    )


def test_parse_date_accepts_only_supported_years(check):
    check(
        lambda cell: year(dates.parse_date(cell)),
        {f"1/1/{y}": y if 1678 <= y <= 2261 else None for y in range(1500, 2400)},
    )


def test_whole_days_between_rounds_down_and_ignores_dst(check):
    start = dates.parse_date(lit("14/10/2017 23:00"))
    cases = {
        "15/10/2017 01:00": 0,
        "14/10/2017 22:00": -1,
        "15/10/2017 22:59:59": 0,
        "15/10/2017 23:00": 1,
        "x": None,
    }
    check(lambda cell: dates.whole_days_between(start, dates.parse_date(cell)), cases)


def test_month_from_name(check):
    assert len(periods.MONTH_NUMBERS) == 40
    check(
        periods.month_from_name,
        {
            " ENE ": 1,
            "sept": 9,
            "August": 8,
            "dic": 12,
            "13": 13,
            "setiembre": None,
            "": None,
        },
    )


def test_split_period(check):
    check(
        periods.split_period,
        {
            **dict.fromkeys(
                [
                    "3.2021",
                    "03/2021",
                    "2021-3",
                    "Marzo\xa0 2021",
                    "5/3/2021",
                    "2021-03-05 10:00:00",
                ],
                (3, 2021),
            ),
            **dict.fromkeys(["marzo", "3", "3.0", "3.00", "+3"], (3, None)),
            **{
                "10.202": (10, 202),
                "13": (13, None),
                "99.2021": (99, 2021),
                "3.000": (3, 0),
                "2021": (2021, None),
            },
            **dict.fromkeys(
                [
                    "setiembre 2021",
                    "3/202",
                    "marzo 21",
                    "ene-feb",
                    "3.5",
                    "31/02/2021",
                    "",
                    None,
                ],
                (None, None),
            ),
        },
    )


def test_repair_year(check):
    check(
        lambda cell: periods.repair_year(cell.cast("int")),
        {"2021": 2021, "202": 2020, "999": 9990, "99": 99, None: None},
    )


def test_period_start(spark):
    df = spark.createDataFrame(
        [(1995, 12), (1989, 1), (1995, 13), (None, 1), (999999999, 1)],
        "year int, month int",
    )
    actual = [
        row[0]
        for row in df.select(periods.period_start(YearRange(1990, 2100))).collect()
    ]
    assert actual == [date(1995, 12, 1), None, None, None, None]


def test_year_range_rejects_reversed_bounds():
    with pytest.raises(ValueError, match="not a range"):
        YearRange(2030, 2020)


@pytest.mark.parametrize(
    ("cells", "names"),
    [
        (
            [" Año ", "Peso Neto (Tn)", "Mes / Año", "Horas\nOperación"],
            ["ano", "peso_neto_tn", "mes__ano", "horas_operacion"],
        ),
        (
            ["Año", "ano_2", "AÑO", "Año 3", "año"],
            ["ano", "ano_2", "ano_3", "ano_3_2", "ano_4"],
        ),
        (["col_2", None, "%", " ", "", None], ["col_2", "col_2_2", "col_3", "col_4"]),
        ([None, ""], []),
        ([], []),
    ],
)
def test_normalize_column_names(spark, cells, names):
    header_df = spark.createDataFrame([(cells,)], "cells array<string>")
    assert (
        header_df.select(
            headers.normalize_column_names(headers.trim_header_row(col("cells")))
        ).first()[0]
        == names
    )
