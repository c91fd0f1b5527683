"""Edge-case tests for the scalar SQL expressions."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.building import values
from tillstar.functions import contacts, dates, numbers, segments, text
from tillstar.functions.literals import literal, literal_list


@pytest.fixture
def check(spark):
    """Assert that an expression over ``x``, ``y`` and ``z`` maps each input to its expected value."""

    def assert_results(expression: str, cases: dict) -> None:
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        rows_sql = ", ".join(f"({literal_list(case)})" for case in inputs)
        df = spark.sql(f"VALUES {rows_sql} AS t({', '.join('xyz'[: len(inputs[0])])})")
        assert dict(zip(cases, values(df, expression), strict=True)) == cases

    return assert_results


def test_literals_round_trip_through_sql(spark):
    # The second value is a synthetic SQL injection attempt.
    inputs = (
        "it's",
        "' OR 1=1 --",
        "back\\slash\\",
        "${env:HOME}",
        "a\nb",
        None,
        True,
        -3,
        0.1,
    )
    inputs += (date(2025, 2, 3), datetime(2025, 2, 3, 4, 5, 6, 7))
    assert values(spark.range(1), *map(literal, inputs)) == [inputs]


def test_ratio_rounds_half_away_from_zero_and_returns_null_for_zero_divisor(check):
    cases = {(201, 200): Decimal("1.01"), (-201, 200): Decimal("-1.01"), (1, 0): None}
    check(
        numbers.ratio("x", "y"),
        cases | {(201, -200): Decimal("-1.01"), (None, 2): None},
    )


def test_ratio_matches_exact_arithmetic_for_large_values_near_rounding_boundary(check):
    def exact_ratio(numerator: int, denominator: int) -> Decimal:
        return Decimal(
            math.floor(Fraction(100 * numerator, denominator) + Fraction(1, 2))
        ).scaleb(-2)

    rng = random.Random(1)
    pairs = [(1005 * 10**15 - 1, 10**18), (1005 * 10**15, 10**18)]
    pairs += [(rng.randrange(10**18), rng.randrange(1, 10**9)) for _ in range(50)]
    check(numbers.ratio("x", "y"), {pair: exact_ratio(*pair) for pair in pairs})


def test_parse_date_prefix_accepts_only_valid_iso_dates(check):
    # Synthetic, deliberately malformed dates.
    invalid = [
        "2025-02-30",
        "17/08/2024",
        "",
        " 2025-01-01",
        "2025-1-1 9",
        "0000-01-01",
        "2025",
        None,
    ]
    valid = ["2024-02-29", "2024-02-29T09:05", "2024-02-299"]
    check(
        dates.parse_date_prefix("x"),
        dict.fromkeys(invalid) | dict.fromkeys(valid, date(2024, 2, 29)),
    )


def test_timestamp_functions_ignore_session_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    time_in_dst_gap = datetime(2025, 3, 9, 2, 30)
    check(dates.hour_start("x"), {time_in_dst_gap: datetime(2025, 3, 9, 2)})
    start = datetime(2025, 3, 9, 1)
    end = datetime(2025, 3, 9, 4, 0, 0, 900_000)
    check(
        dates.seconds_between("x", "y"), {(start, end): 10_800, (end, start): -10_800}
    )


def test_business_ids_are_padded_but_never_truncated(check):
    cases = {42: "CUST000042", 1234567: "CUST1234567", -7: "CUST-00007", None: None}
    check(
        text.format_business_id("customer", "x"), cases | {-(2**63): f"CUST{-(2**63)}"}
    )
    check(text.format_business_id("web_shop", "x"), {3: "ECOM0003"})
    dated_cases = {(42, date(2025, 12, 3)): "TXN2025120300000042", (42, None): None}
    check(text.format_business_id("transaction", "x", day="y"), dated_cases)


def test_title_case_matches_python(check):
    words = [
        "x-large",
        "3d",
        "maker's",
        "über",
        "ÉLAN",
        "mIsT",
        " two  tone ",
        "",
        "ΟΣ",
    ]
    check(text.title_case("x"), {word: word.title() for word in words} | {None: None})


def test_first_word_skips_any_whitespace(check):
    check(
        text.first_word("x"),
        {"Hand Tools": "Hand", " \tPet Food": "Pet", " ": "", "": ""},
    )


def test_email_status(check):
    # Synthetic email addresses.
    valid = ["a@b.test", "É@b.c.test", "a@" + "b." * 20_000 + "test"]
    invalid = [
        "a@b",
        "@b.test",
        "a@@b.test",
        "a@b..test",
        "a@b.test.",
        "a b@c.test",
        "a@b.test\n",
    ]
    cases = dict.fromkeys(valid, "valid") | dict.fromkeys(invalid, "invalid")
    missing = dict.fromkeys([None, "", contacts.UNKNOWN_EMAIL], "missing")
    check(contacts.email_status("x"), cases | missing)


def test_phone_status(check):
    # Synthetic phone numbers.
    valid = ["5550100", "+1 (555) 010.0100 x12", "1" * 15]
    invalid = ["555010", "1" * 16, "555010x12", "5550100x", "5550100\n", "٥٥٥٠١٠٠"]
    cases = dict.fromkeys(valid, "valid") | dict.fromkeys(invalid, "invalid")
    missing = dict.fromkeys([None, "", contacts.UNKNOWN_PHONE], "missing")
    check(contacts.phone_status("x"), cases | missing)


def test_activity_status_thresholds_are_inclusive(check):
    cases = {-5: "Active", 30: "Active", 31: "At Risk", 90: "At Risk"}
    check(
        segments.activity_status("x"),
        cases | {91: "Lapsing", 180: "Lapsing", 181: "Churned"},
    )


def test_rfm_segment_uses_first_matching_rule(check):
    cases = {
        (30, 10, 1000.0): "Champions",
        (30, 10, 999.99): "Loyal Customers",
        (61, 5, 500.0): "Potential Loyalists",
        (30, 2, 50.0): "New Customers",
        (31, 2, 50.0): "Others",
        (91, 20, 5000.0): "At Risk",
        (181, 1, 1.0): "Churned",
    }
    check(segments.rfm_segment("x", "y", "z"), cases)
