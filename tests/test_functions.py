"""Test column functions on edge cases."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from curbside.functions import (
    arithmetic,
    dates,
    geo,
    keys,
    localized,
    text,
    times,
    urls,
)
from curbside.functions.columns import within
from curbside.functions.fiscal import FiscalCalendar
from curbside.functions.relative import RunClock


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper that checks (expression, expected) pairs in one query in a DST time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")

    def assert_expressions(*cases):
        actual = (
            session.range(1).select(*(expression for expression, _ in cases)).first()
        )
        assert list(actual) == [expected for _, expected in cases]

    return assert_expressions


def test_safe_arithmetic_handles_null_and_invalid_inputs(check):
    check(
        (arithmetic.safe_add("1", "int(NULL)", "3"), 4),
        (arithmetic.safe_subtract("int(NULL)", "2", "3"), -5),
        (arithmetic.safe_divide("6", "0"), None),
        (arithmetic.safe_divide("10", "4"), 2.5),
        (arithmetic.safe_cast("'x'", "int"), None),
        (arithmetic.log_natural("0"), None),
        (arithmetic.arithmetic_min("1", "int(NULL)"), None),
        (arithmetic.arithmetic_max("1", "2"), 2),
    )


def test_parse_money_accepts_only_plain_decimals(check):
    valid = {" 1.20 ": "1.2", "-3": "-3", "0.00005": "0.0001"}
    invalid = ["", "n/a", "1,20", "1e3", "10%", "1\n", "9" * 40]
    check(
        *(
            (arithmetic.parse_money(F.lit(raw)), Decimal(parsed))
            for raw, parsed in valid.items()
        ),
        *((arithmetic.parse_money(F.lit(raw)), None) for raw in invalid),
    )


def test_percent_is_rounded_only_once(check):
    check(
        (arithmetic.percent("1", "3"), Decimal("33.333")),
        (arithmetic.percent("-1", "64"), Decimal("-1.563")),
        (arithmetic.percent("49999", "10000000000"), Decimal("0.000")),
        (arithmetic.percent("1", "0"), None),
        (arithmetic.not_percent("1", "3"), Decimal("66.667")),
    )


def test_exceeds_share_uses_exact_comparison(check):
    def to_money(amount: str):
        return F.lit(Decimal(amount)).cast(arithmetic.MONEY)

    check(
        (arithmetic.exceeds_share(to_money("7"), to_money("100"), 0.07), False),
        (arithmetic.exceeds_share(to_money("0.0001"), to_money("0.0999"), 0.001), True),
    )


def test_width_bucket_includes_lower_bounds(check):
    bins = {190_000: 0, 200_000: 1, 400_000: 3, 600_000: 5}
    check(
        *(
            (arithmetic.width_bucket(F.lit(v), 200_000, 600_000, 4), n)
            for v, n in bins.items()
        )
    )


def test_within_requires_a_bound():
    with pytest.raises(ValueError, match="min_value"):
        within(None)


def test_haversine_distance(check):
    paris_to_amsterdam = ("48.864716", "2.349014", "52.379189", "4.899431")
    check(
        (F.round(geo.haversine_distance(*paris_to_amsterdam)), 267),
        (F.round(geo.haversine_distance(*paris_to_amsterdam, unit="km")), 430),
        (geo.haversine_distance("1", "2", "1", "2"), 0),
        (geo.haversine_distance("1", "2", "double(NULL)", "2"), None),
        (F.round(geo.haversine_distance("8", "0", "-8", "180")), 12444),
    )


def test_surrogate_key_distinguishes_null_from_empty_string(check):
    fields = ["'a'", "string(NULL)", "DATE '2020-01-02'"]
    check(
        (keys.generate_surrogate_key(fields), md5(b"a-_null_-2020-01-02").hexdigest()),
        (
            keys.generate_surrogate_key(fields, null_as=""),
            md5(b"a--2020-01-02").hexdigest(),
        ),
    )


def test_regexp_instr_counts_code_points(check):
    message = F.lit("😀 E1 and\ne2, E3")
    check(
        (text.regexp_instr(message, "E[0-9]"), 3),
        (text.regexp_instr(message, "E[0-9]", occurrence=2), 14),
        (text.regexp_instr(message, "E[0-9]", occurrence=2, flags="i"), 10),
        (text.regexp_instr(message, "E[0-9]|x", position=4), 14),
        (text.regexp_instr(message, "E[0-9]", occurrence=3), 0),
        (text.regexp_instr("string(NULL)", "E"), None),
        (text.regexp_instr(F.lit("xaab"), r"(a)\1"), 2),
        (
            text.regexp_instr(F.lit("xaabb"), r"(?<letter>\w)\k<letter>", occurrence=2),
            4,
        ),
        (text.regexp_instr(F.lit("ab cd"), r"\b", occurrence=3), 4),
    )
    with pytest.raises(ValueError, match="flags"):
        text.regexp_instr(message, "E", flags="x")


def test_text_helpers(check):
    check(
        (text.contains("'Lock TIMEOUT'", "timeout"), True),
        (text.contains("'Lock TIMEOUT'", "timeout", case_sensitive=True), False),
        (text.join_values(["1", "string(NULL)", "''"]), "1; NULL; "),
        (text.name_part("'a..c'", 2), ""),
        (text.name_part("'a.b'", 3), None),
    )


@pytest.mark.parametrize(
    ("url", "host", "path", "parameter"),
    [
        ("https://a.example:8080/x/y#z?id=1&b=2", "a.example:8080", "x/y#z", "1"),
        ("a.example?uid=7", "a.example", "", "7"),
        ("a.example", "a.example", "a.example", None),
        ("android-app://m.example/?id=", "m.example", "/m.example/", None),
        (None, None, None, None),
    ],
)
def test_url_parts(check, url, host, path, parameter):
    url = F.lit(url).cast("string")
    check(
        (urls.get_url_host(url), host),
        (urls.get_url_path(url), path),
        (urls.get_url_parameter(url, "id"), parameter),
    )


def test_timestamps_in_dst_gap_are_not_shifted(check):
    gap_time = datetime(2022, 3, 13, 2, 30, 5, 700_000)
    check(
        (times.time_trunc("hour", gap_time), datetime(2022, 3, 13, 2)),
        (times.time_trunc("week", gap_time), datetime(2022, 3, 7)),
        (times.time_trunc("quarter", gap_time), datetime(2022, 1, 1)),
        (times.format_time(gap_time, "yyyy-MM-dd, HH:mm"), "2022-03-13, 02:30"),
        (times.seasonality_key("hour_of_week", gap_time), "Sunday2"),
        (times.to_unixtimestamp(gap_time), 1647138605),
        (times.seconds_between(date(2022, 3, 13), gap_time), 9005.7),
        (times.convert_timezone(gap_time), datetime(2022, 3, 12, 18, 30, 5, 700_000)),
    )


def test_periods_between_counts_boundaries_crossed(check):
    start = datetime(2022, 7, 31, 23)
    end = datetime(2022, 8, 1, 1)
    expected = {"hour": 2, "day": 1, "week": 1, "month": 1, "quarter": 0, "year": 0}
    check(
        *(
            (times.periods_between(unit, start, end), count)
            for unit, count in expected.items()
        ),
        (times.periods_between("day", end, start), -1),
    )


def test_timestamp_epoch_conversion_rounding_and_addition(check):
    check(
        (times.to_unixtimestamp(datetime(1969, 12, 31, 23, 59, 59, 1)), -1),
        (
            times.from_unixtimestamp("1500", "milliseconds"),
            datetime(1970, 1, 1, 0, 0, 1, 500_000),
        ),
        (times.round_timestamp(datetime(2020, 1, 1, 12)), datetime(2020, 1, 2)),
        (times.round_timestamp(datetime(2020, 1, 1, 11, 59)), datetime(2020, 1, 1)),
        (
            times.time_add("month", 1, datetime(2020, 1, 31, 5)),
            datetime(2020, 2, 29, 5),
        ),
    )


def test_timestamp_parsing_is_strict(check):
    invalid = [
        "2022-02-30 10:00:00",
        "2022-1-1 10:00:00",
        "2022-01-01T10:00:00",
        "2022-01-01",
        "",
    ]
    check(
        (times.parse_timestamp("'2022-01-01 10:00:00'"), datetime(2022, 1, 1, 10)),
        (times.at_time_of_day("DATE '2022-01-01'", "'24:00:00'"), None),
        *((times.parse_timestamp(F.lit(raw)), None) for raw in invalid),
    )


def test_date_filter(check):
    noon = "TIMESTAMP_NTZ '2022-06-01 12:00:00'"
    day = date(2022, 6, 1)
    check(
        (times.date_filter(noon, None), True),
        (times.date_filter(noon, day), True),
        (times.date_filter(noon, day, day), False),
        (times.date_filter(noon, day, datetime(2022, 6, 1, 12)), True),
    )


def test_calendar_fields_for_sunday(check):
    day = "DATE '2020-11-29'"
    check(
        (dates.day_of_week(day), 7),
        (dates.day_of_week(day, isoweek=False), 1),
        (dates.day_of_year(day), 334),
        (dates.date_part("quarter", day), 4),
        (dates.week_start(day), date(2020, 11, 29)),
        (dates.iso_week_start(day), date(2020, 11, 23)),
        (dates.iso_year_week(day), "2020-W48"),
        (dates.iso_year_week("DATE '2021-01-03'"), "2020-W53"),
        (dates.last_day_of("quarter", day), date(2020, 12, 31)),
    )


def test_relative_dates_respect_time_zone(check):
    clock = RunClock(datetime(2022, 1, 1, 3))
    check(
        (clock.today(), date(2021, 12, 31)),
        (clock.yesterday(), date(2021, 12, 30)),
        (clock.tomorrow(), date(2022, 1, 1)),
        (clock.n_days_ago(2, "DATE '2020-03-01'"), date(2020, 2, 28)),
        (clock.last_week(), date(2021, 12, 20)),
        (clock.next_week(), date(2022, 1, 3)),
        (clock.last_month(), date(2021, 11, 1)),
        (clock.last_month_name(), "Nov"),
        (clock.last_month_number(), 11),
        (clock.next_month_name(short=False), "January"),
        (clock.next_month_number(), 1),
        (clock.periods_since(date(2021, 10, 31), "month"), 2),
    )


def test_localized_names_use_standalone_form(frame):
    expected = {
        "en": ("Wednesday", "December"),
        "nl": ("woensdag", "december"),
        " DE ": ("Mittwoch", "Dezember"),
        "fr": ("mercredi", "décembre"),
        "es": ("miércoles", "diciembre"),
        "it": ("mercoledì", "dicembre"),
        "pt": ("quarta-feira", "dezembro"),
        "pl": ("środa", "grudzień"),
        "da": ("onsdag", "december"),
        "sv": ("onsdag", "december"),
        "tr": ("Çarşamba", "Aralık"),
        "cs": ("středa", "prosinec"),
        "fi": ("keskiviikko", "joulukuu"),
        "xx": (None, None),
    }
    day = "DATE '2021-12-01'"
    code = localized.language_code("language")
    names_df = frame("language string", *expected).select(
        "language",
        localized.day_name_localized(day, code),
        localized.month_name_localized(day, code),
    )
    assert {
        language: tuple(names) for language, *names in names_df.collect()
    } == expected


def test_short_localized_names_have_no_trailing_period(check):
    check(
        (localized.day_name_localized("DATE '2021-03-01'", "de", short=True), "Mo"),
        (localized.month_name_localized("DATE '2021-03-01'", "nl", short=True), "mrt"),
    )


@pytest.mark.parametrize(
    ("month", "week_start", "shift"), [(1, 1, 1), (12, 1, 1), (6, 2, 0)]
)
def test_fiscal_year_ends_on_week_boundary_nearest_month_end(
    spark, month, week_start, shift
):
    def get_year_end(year: int) -> date:
        month_end = date(year + shift + month // 12, month % 12 + 1, 1) - timedelta(1)
        candidates = (month_end + timedelta(offset) for offset in range(-3, 4))
        return next(
            day for day in candidates if (day.isoweekday() + 1) % 7 + 1 == week_start
        )

    calendar = FiscalCalendar(month, week_start, shift)
    df = spark.range(4000).selectExpr("date_add(DATE '2014-01-01', int(id)) AS day")
    year = calendar.year_of("day")
    for day, fiscal_year, year_end in df.select(
        "day", year, calendar.last_day(year)
    ).collect():
        assert (
            get_year_end(fiscal_year - 1) < day <= get_year_end(fiscal_year) == year_end
        )
