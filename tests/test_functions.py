from datetime import date, datetime, timedelta

import pytest
from dateutil.easter import easter
from pyspark.sql.functions import col, struct

from roadtoll.functions import dates, geo, people, risk, text, values
from tests.datasets import make_df


@pytest.fixture
def check(spark):
    """Return a column function assertion helper. `cases` maps arguments of the given types to expected results."""

    def assert_cases(function, types: str, cases: dict) -> None:
        ddl = ", ".join(
            f"argument_{position} {data_type}"
            for position, data_type in enumerate(types.split())
        )
        df = make_df(
            spark, ddl, (case if isinstance(case, tuple) else (case,) for case in cases)
        )
        results = df.select(function(*map(col, df.columns))).collect()
        assert dict(zip(cases, (result for (result,) in results))) == cases

    return assert_cases


def test_clean_trims_whitespace_and_converts_placeholders_to_null(check):
    null_cases = dict.fromkeys([None, "", " \t\r\n\xa0", "nan", "NaN", " nOnE "])
    check(
        text.clean,
        "string",
        {
            "\xa0 a b\t": "a b",
            "nano": "nano",
            "-1": "-1",
            "\x0bx": "\x0bx",
            **null_cases,
        },
    )


def test_number_parsing(check):
    invalid = dict.fromkeys(
        [
            "3.",
            ".5",
            "+1",
            "1e3",
            "1.0d",
            "6,5",
            "1234567890",
            "١",
            "1\x85",
            "NaN",
            None,
        ]
    )
    check(text.number, "string", {" 612.5 ": 612.5, "-1": -1.0, **invalid})
    check(
        text.whole_number,
        "string",
        {"3": 3, "03": 3, "3.00": 3, "-1\n": -1, "3.5": None, **invalid},
    )


def test_folding_normalizes_case_and_typography_but_preserves_accents(check):
    check(text.fold_wording, "string", {" L’ÉTÉ\xa0–\xa0tôt ": "l'été - tôt"})
    check(text.fold_case, "string", {" L’ÉTÉ\xa0–\xa0tôt ": "l’été – tôt"})


def test_zero_pad_does_not_truncate(check):
    check(
        lambda code: text.zero_pad(code, 5),
        "string",
        {"1": "00001", "123456": "123456", None: None},
    )


def test_date_parsing(check):
    invalid_dates = dict.fromkeys(
        ["2015-02-29", "2016-2-1", "0999-01-01", "2016-02-01T00:00", "01/02/2016"]
    )
    check(dates.iso_day, "string", {" 2016-02-29": date(2016, 2, 29), **invalid_dates})
    invalid_parts = [
        ("2015", "2", "30"),
        ("abc", "1", "1"),
        ("999", "1", "1"),
        ("2015", None, "1"),
        ("2015", "-1", None),
    ]
    valid_parts = {
        ("2015.0", "02", " 3"): date(2015, 2, 3),
        ("1582", "10", "10"): date(1582, 10, 10),
    }
    check(
        dates.day_from_parts,
        "string string string",
        valid_parts | dict.fromkeys(invalid_parts),
    )


def test_time_parsing(check):
    times = {
        "14:05": (14, 5),
        "1405": (14, 5),
        "9:5": (9, 5),
        "7": (7, None),
        "24:30": (None, 30),
        "2360": (23, None),
    }
    times |= dict.fromkeys(["905", "10:20:30", "8h15", ":5", "5:", None], (None, None))
    check(
        lambda time: struct(dates.parse_hour(time), dates.parse_minute(time)),
        "string",
        times,
    )


def test_calendar_parts(check):
    def extract_parts(date_col):
        return struct(
            *(
                f(date_col)
                for f in (
                    dates.date_key,
                    dates.iso_weekday,
                    dates.day_name,
                    dates.season,
                )
            )
        )

    cases = {
        date(2016, 1, 3): (20160103, 7, "Dimanche", "Hiver"),
        date(2016, 8, 1): (20160801, 1, "Lundi", "Été"),
    }
    check(extract_parts, "date", cases)


def test_easter_sunday_matches_dateutil(check):
    check(
        dates.easter_sunday, "int", {year: easter(year) for year in range(1000, 10_000)}
    )


def test_public_holidays(check):
    holidays = {
        date(2016, 3, 28): "Lundi de Pâques",
        date(2016, 5, 5): "Ascension",
        date(2016, 5, 16): "Lundi de Pentecôte",
        date(2008, 5, 1): "Fête du Travail",
        date(2016, 3, 27): None,
    }
    check(dates.public_holiday, "date", holidays)


def test_school_holidays_span_year_boundary(check):
    christmas = {date(2016, 12, 17) + timedelta(offset): "Noël" for offset in range(16)}
    check(
        dates.school_holiday,
        "date",
        {date(2016, 12, 16): None, **christmas, date(2017, 1, 2): None},
    )


def test_timestamp_ntz_comparison_ignores_session_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    midnight = datetime(2020, 1, 1)
    cases = {midnight - timedelta(microseconds=1): True, midnight: False, None: False}
    check(lambda _: dates.is_before("argument_0", midnight), "timestamp_ntz", cases)


def test_coordinates(check):
    implied_decimals = {
        "4872760": 48.7276,
        "-247876": -2.47876,
        "-2478760": -2.47876,
        "23522190": 2.352219,
    }
    literal_values = {
        "48.8566": 48.8566,
        "48,8566": 48.8566,
        "12345": 12345.0,
        "0": 0.0,
        "-.5": -0.5,
        "5.": 5.0,
    }
    check(
        geo.coordinate,
        "string",
        implied_decimals
        | literal_values
        | dict.fromkeys(["", "nan", "1.2.3", "1.0d", "-", None]),
    )


def test_two_digit_coordinates(check):
    valid = {
        "48,85": 48.85,
        "4872760": 48.7276,
        "-247876": -2.47876,
        "23522190": 23.52219,
        "48": 48.0,
    }
    check(
        geo.two_digit_coordinate,
        "string",
        valid | dict.fromkeys(["5", "48.85", "1,2,3", None]),
    )


def test_commune_codes(check):
    codes = {
        ("75", "56"): "75056",
        ("75", "116"): "75116",
        ("75", "75056"): "75056",
        ("75", "6"): "756",
    }
    check(
        geo.full_commune_code,
        "string string",
        codes | {(None, "75056"): None, ("75", None): None},
    )


def test_zone_types(check):
    check(
        geo.zone_type,
        "int",
        {
            1999: "Rural",
            2000: "Périurbain",
            10_000: "Périurbain",
            10_001: "Urbain",
            None: None,
        },
    )


def test_ages(check):
    check(
        people.age_in,
        "int int",
        {
            (2015, 1990): 25,
            (2015, 1895): 120,
            (2015, 1894): None,
            (2015, -(2**31)): None,
        },
    )
    check(
        people.age_band,
        "int",
        {14: "0-14", 15: "15-24", 74: "65-74", 75: "75+", None: None},
    )
    check(
        lambda age: people.age_band(age, people.BROAD_AGE_BANDS),
        "int",
        {64: "25-64", 65: "65+"},
    )


def test_equipment(check):
    codes = {
        "11": (True, True),
        "22": (True, False),
        "13": (True, None),
        "1": (True, None),
        "01": (False, None),
    }
    codes |= dict.fromkeys([" 11", "", None], (None, None))
    check(
        lambda code: struct(people.has_equipment(code), people.used_equipment(code)),
        "string",
        codes,
    )


def test_conditions_risk(check):
    by_flags = {(False, False): 1, (True, False): 4, (False, True): 4, (True, True): 5}
    check(risk.conditions_risk_from_flags, "boolean boolean", by_flags)
    by_codes = {
        (3, 4): 5,
        (4, 3): 5,
        (3, 1): 4,
        (1, 2): 4,
        (4, 1): 2,
        (1, 1): 2,
        (5, 5): 2,
    }
    check(risk.conditions_risk_from_codes, "int int", by_codes)


def test_road_risk(check):
    high_risk = {(7, 1, 1): 5, (1, 3, 4): 4, (2, 3, 4): 4}
    lower_risk = {
        (2, 1, 1): 3,
        (1, 2, 1): 2,
        (1, 1, 1): 1,
        (8, 1, 1): 1,
        (None, None, None): 1,
    }
    check(risk.five_level_road_risk, "int int int", high_risk | lower_risk)
    check(
        risk.three_level_road_risk,
        "int int int",
        high_risk | dict.fromkeys(lower_risk, 2),
    )


def test_percent_requires_positive_denominator(check):
    check(
        values.percent,
        "int int",
        {(1, 4): 25.0, (1, 0): None, (1, -4): None, (1, None): None},
    )


def test_ratio_equal_to_threshold_gets_lower_tier(check):
    def compute_tier(*_):
        ratio = values.relative_rate(*(f"argument_{position}" for position in range(4)))
        return values.assign_tier(ratio, {1.5: "raised", 3: "high"}, "normal")

    cases = {
        (3, 10, 10, 100): "raised",
        (4, 10, 10, 100): "high",
        (3, 20, 10, 100): "normal",
        (0, 5, 0, 9): "normal",
    }
    check(compute_tier, "bigint bigint bigint bigint", cases)
