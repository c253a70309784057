"""Unit tests for column expressions, using hand-computed expected values."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, explode, lit

from almoner.functions import attributes, codes, dates, names, numbers, text
from almoner.rules import SEGMENTS, CodeRule


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(spark, configure, request):
    """Return a helper that asserts a column function maps each input to its expected output."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_outputs(column_fn, cases: dict) -> None:
        input_df = spark.range(1).select(
            explode(array(*map(lit, cases))).alias("value")
        )
        assert [
            row[0] for row in input_df.select(column_fn(col("value"))).collect()
        ] == list(cases.values())

    return assert_outputs


def test_key_number_parses_only_ascii_digits(check):
    invalid = ["", " 1", "1 ", "1\n", "+1", "-1", "1.0", "1e2", "１", "1" * 19, None]
    check(
        numbers.key_number,
        {"0000135": 135, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid),
    )


def test_parse_amount_requires_strict_decimal_format(check):
    valid = {"12": Decimal(12), "-0.5": Decimal("-0.5"), "9" * 16: Decimal("9" * 16)}
    invalid = ["1,50", "1.505", ".5", "5.", " 5", "5\n"]
    check(numbers.parse_amount, valid | dict.fromkeys(invalid))


def test_period_to_due_date(check):
    invalid = ["1713", "1700", "170", "17033", "17 3", "", None]
    cases = {"1703": date(2017, 3, 26), "0012": date(2000, 12, 26)} | dict.fromkeys(
        invalid
    )
    check(lambda period: dates.period_to_due_date(period, 26), cases)


def test_parse_local_time_ignores_session_time_zone(check, configure):
    configure("spark.sql.session.timeZone", "Europe/Amsterdam")
    dst_gap_case = {"2018-03-25T02:30:00": datetime(2018, 3, 25, 2, 30)}
    invalid = [
        "2018-02-30T00:00:00",
        "2018-01-01 10:00:00",
        "2018-01-01T24:00:00",
        "2018-01-01",
    ]
    check(dates.parse_local_time, dst_gap_case | dict.fromkeys(invalid))


def test_format_street_line(check):
    cases = {
        "12": "Laan 12",
        "12a": "Laan 12 a",
        "12-a": "Laan 12 a",
        "12/3": "Laan 12 3",
        "12 a": "Laan 12  a",
        "A12": "Laan  A12",
        "12-/a": "Laan 12 /a",
        "12-": "Laan 12 ",
        "": "Laan ",
        None: "Laan",
    }
    check(
        lambda house_number: names.format_street_line(lit("Laan"), house_number), cases
    )


def test_phone_number_is_extracted_after_nine_to_seventeen_spaces(check):
    expected_by_gap = {8: "", 9: "06-1", 17: "06-1", 18: ""}
    check(
        attributes.shown_phone_number,
        {f"1{' ' * n}06-1": expected for n, expected in expected_by_gap.items()},
    )


def test_bic_is_extracted_at_fixed_offset(check):
    check(
        attributes.bic_of,
        {f"NL00{' ' * 17}TESTNL2A": "TESTNL2A", f"NL00{' ' * 16}TESTNL2A": ""},
    )


def test_iban_check_digits_match_integer_mod_97(check):
    # Synthetic maximum-length IBANs covering every possible pair of check digits.
    ibans = [f"XA{digits:02d}TEST{'Z9' * 13}" for digits in range(100)]
    iban_integers = (
        int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) for iban in ibans
    )
    check(
        attributes.has_valid_check_digits,
        {iban: n % 97 == 1 for iban, n in zip(ibans, iban_integers)},
    )


def test_split_part_handles_accented_characters(check):
    cases = {"Mw./Renée-Zoë/de/Boer": "de", "Mw./Els": "", None: None}
    check(lambda delimited: text.split_part(delimited, "/", 3), cases)


def test_contains_any_is_literal_and_case_insensitive(check):
    cases = {"een CORR. post": True, "corrX": False, "x (y": True, None: None}
    check(lambda description: text.contains_any(description, ["Corr.", "x (y"]), cases)


def test_matches_code_rule(check):
    cases = {"kor": True, "XKORXX": True, "KORK05": False, "WAKORD": False, None: False}
    check(
        lambda packed_codes: codes.matches_code_rule(packed_codes, SEGMENTS["scriba"]),
        cases,
    )
    mailing_rule = CodeRule(none_of=("OPA",))
    check(
        lambda packed_codes: codes.matches_code_rule(packed_codes, mailing_rule),
        {"": True, None: True},
    )
