"""Edge case tests for column expressions."""

import hashlib
import math
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldbook.functions import dates, geo, labels, numbers, text
from fieldbook.rules import shift_months, get_sales_window

NINE_AM = datetime(2026, 7, 20, 9)


@pytest.fixture
def check(spark) -> Callable:
    """Return a helper asserting that a column function maps each input to its expected value."""

    def assert_cases(column_fn: Callable, data_type: str, cases: dict) -> None:
        inputs = pd.DataFrame({"value": list(cases)}, dtype=object)
        results = spark.createDataFrame(inputs, f"value {data_type}").select(
            column_fn("value")
        )
        assert dict(zip(cases, (row[0] for row in results.collect()))) == cases

    return assert_cases


def test_clean_text_trims_unicode_whitespace(check):
    padded = "\N{IDEOGRAPHIC SPACE}\t a b\N{NO-BREAK SPACE}\r\n"
    check(text.clean_text, "string", {padded: "a b", "a\nb": "a\nb", " ": "", None: ""})


def test_fold_name_decomposes_any_script(check):
    cases = {
        " São João ": "SAO JOAO",
        "Sa\N{COMBINING TILDE}o": "SAO",
        "Việt": "VIET",
        "Ёлка": "ЕЛКА",
        "Straße": "STRASSE",
        "Søren": "SØREN",
        None: "",
    }
    check(text.fold_name, "string", cases)


def test_slug_preserves_accents_and_punctuation(check):
    check(text.slug, "string", {"S.J. do\tNorte": "s.j.donorte", "SÃO JOÃO": "sãojoão"})


def test_pad_code_never_truncates(check):
    check(
        lambda c: text.pad_code(c, 4),
        "string",
        {"1": "0001", "": "0000", "12345": "12345"},
    )


def test_digest_ignores_case_and_padding_but_not_accents(check):
    # These access codes are dummy test values.
    plain, accented = (
        hashlib.sha256(code.encode()).hexdigest() for code in ("cafe", "café")
    )
    check(text.normalized_digest, "string", {" CAFE\t": plain, "CAFÉ": accented})


def test_parse_number_accepts_only_finite_decimals(check):
    accepted = {"-21,5": -21.5, "+.5": 0.5, "5.": 5.0, "1E2": 100.0, "0.0": 0.0}
    rejected = dict.fromkeys(
        ["", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1,2,3", "1\n", None]
    )
    check(numbers.parse_number, "string", accepted | rejected)


def test_monthly_mean_rounds_half_away_from_zero(check):
    cases = {"0.06": "0.01", "0.05": "0.00", "0.30": "0.03", "-0.06": "-0.01"}
    check(
        numbers.monthly_mean,
        "decimal(18,2)",
        {Decimal(a): Decimal(b) for a, b in cases.items()},
    )


def test_whole_monthly_revenue_rounds_half_toward_positive_infinity(check):
    cases = {
        Decimal(30): 3,
        Decimal(-30): -2,
        Decimal("29.99"): 2,
        Decimal("-30.01"): -3,
        None: 0,
    }
    check(numbers.whole_monthly_revenue, "decimal(18,2)", cases)


def test_compact_date_rejects_invalid_dates(check):
    rejected = dict.fromkeys(
        ["20260231", "2026-3-5", "2026071", "202607011", "00000101", "", None]
    )
    rejected |= dict.fromkeys(["2026071 ", "2026071T", "+2260701", "２０２６0701"])
    check(dates.compact_date, "string", {"20240229": date(2024, 2, 29)} | rejected)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_visit_timestamp_parses_all_formats_in_any_time_zone(check, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    nine_am_inputs = ["46223.375", "46223.374999999"]
    nine_am_inputs += ["20/07/2026 09:00", "20/7/2026T9:00:00", "2026-07-20 9:00"]
    rejected = [
        "100000",
        "-1",
        "4e4",
        "2026-7-20",
        "20/07/26",
        "31/06/2026",
        "20/07/2026 24:00",
        "",
    ]
    other_cases = {
        "20/07/2026": datetime(2026, 7, 20),
        "8/3/2026 2:30": datetime(2026, 3, 8, 2, 30),
    }
    check(
        dates.visit_timestamp,
        "string",
        dict.fromkeys(nine_am_inputs, NINE_AM) | dict.fromkeys(rejected) | other_cases,
    )


def test_durations_and_time_buckets_ignore_dst_transitions(check, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    before_dst = F.lit("2026-03-08 01:30").cast("timestamp_ntz")
    during_dst = datetime(2026, 3, 8, 3, 30, 30)
    check(
        lambda c: dates.minutes_between(before_dst, c),
        "timestamp_ntz",
        {during_dst: 120.5},
    )
    buckets = {
        during_dst: during_dst.replace(second=0),
        datetime(1969, 1, 1, 0, 9): datetime(1969, 1, 1),
    }
    check(lambda c: dates.floor_to_interval(c, 10), "timestamp_ntz", buckets)


def test_sheet_labels(check):
    check(
        labels.day_label,
        "date",
        {date(2026, 7, 6): "Seg 6/07", date(2026, 12, 26): "Sáb 26/12"},
    )
    check(labels.name_label, "string", {"é" * 26: "é" * 26, "é" * 27: "é" * 25 + "…"})
    check(labels.class_label, "string", {"A": "A", "": "?", None: "?"})
    amounts = {
        999: "R$999",
        1000: "R$1.0k",
        1150: "R$1.2k",
        1249: "R$1.2k",
        -1500: "R$-1500",
    }
    check(labels.revenue_label, "bigint", amounts)
    check(
        labels.grouped_digits, "bigint", {0: "0", -1200: "-1.200", 1234567: "1.234.567"}
    )


def test_distance_along_the_equator(check):
    def distance_from_origin(lon: str):
        return F.round(geo.distance_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), lon), 6)

    half_circumference = 6371 * math.pi
    cases = {
        0.0: 0,
        1.0: round(half_circumference / 180, 6),
        180.0: round(half_circumference, 6),
    }
    check(distance_from_origin, "double", cases)


def test_in_range_is_never_null(check):
    cases = {90.0: True, -90.01: False, math.inf: False, None: False}
    check(lambda lat: geo.in_range(lat, F.lit(-180.0)), "double", cases)


def test_windows_use_calendar_months():
    assert get_sales_window(date(2026, 7, 20))[:2] == (
        date(2025, 7, 20),
        date(2026, 3, 22),
    )
    assert get_sales_window(date(2024, 2, 29)).first_day == date(2023, 2, 28)
    assert shift_months(date(2026, 1, 31), -2) == date(2025, 11, 30)
