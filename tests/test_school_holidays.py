from datetime import date, timedelta

import pandas as pd

from roadtoll.analyses import timing
from roadtoll.queries.analyses import usual_holiday_effect
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.datasets import make_silver


def test_detects_synthetic_holiday_effect(spark):
    def get_accident_count(day: date) -> int:
        baseline = 8 if day.weekday() == 4 else 4
        if date(2016, 10, 22) <= day <= date(2016, 11, 6):
            return 2 * baseline
        return 0 if date(2016, 4, 9) <= day <= date(2016, 5, 8) else baseline

    days = (date(2016, 1, 10) + timedelta(offset) for offset in range(330))
    silver = make_silver(
        spark,
        accidents=[
            (f"{day}-{n}", day) for day in days for n in range(get_accident_count(day))
        ],
    )
    effect_df = timing.compute_school_holiday_effect(
        silver, timing.build_accident_calendar(silver.accidents)
    )
    assert collect_sorted_rows(
        effect_df, "periode_vacances", "nb_jours", "ratio", "verdict"
    ) == [
        ("Hiver", 30, 1.0, "not_significant"),
        ("Printemps", 30, 0.0, "lower"),
        ("Toussaint", 16, 2.0, "higher"),
        ("Été", 58, 1.0, "not_significant"),
    ]


def test_observed_and_expected_accidents_match_pandas_daily_counts(spark, sample_dir):
    accidents_pdf = pd.read_parquet(f"{sample_dir}/stored_accidents.parquet")
    daily_counts = (
        pd.to_datetime(accidents_pdf["date_accident"])
        .value_counts()
        .sort_index()
        .asfreq("D", fill_value=0)
    )
    effect_df = usual_holiday_effect(spark, sample_dir)
    actual = collect_sorted_rows(
        effect_df, "first_day", "last_day", "nb_accidents", "nb_accidents_expected"
    )

    holiday_counts = {
        (start, end): daily_counts[str(start) : str(end)] for start, end, *_ in actual
    }
    non_holiday_counts = daily_counts.drop(pd.concat(holiday_counts.values()).index)
    baseline = non_holiday_counts.groupby(
        [non_holiday_counts.index.year, non_holiday_counts.index.weekday]
    ).mean()
    expected = [
        (
            *period,
            counts.sum(),
            sum(baseline[day.year, day.weekday()] for day in counts.index),
        )
        for period, counts in holiday_counts.items()
    ]
    assert len(actual) >= 5 * daily_counts.index.year.nunique()
    assert_same_rows(actual, expected)


def test_holiday_effect_is_empty_for_empty_input(spark, empty_dir):
    assert usual_holiday_effect(spark, empty_dir).isEmpty()
