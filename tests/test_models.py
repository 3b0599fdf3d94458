from collections import Counter
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, when

from roadtoll.models import segments, severity
from roadtoll.models.forecast import forecast_monthly_accidents
from roadtoll.plans import models as jobs
from roadtoll.queries import models as queries
from roadtoll.sources.inputs import Inputs, Silver
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.datasets import make_df, make_silver

SCORING_START_DATE = date(2020, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_converged(spark, data_root, scale):
    communes_pdf = queries.commune_risk_segments(
        spark, str(data_root / scale)
    ).toPandas()
    profiles = communes_pdf[list(segments.SHARE_COLUMNS)]
    by_segment = profiles.groupby(communes_pdf["segment"])
    assigned_sq_dist = ((profiles - by_segment.transform("mean")) ** 2).sum(axis=1)
    nearest_sq_dist = (
        ((profiles.to_numpy()[:, None] - by_segment.mean().to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )

    assert set(communes_pdf["segment"]) <= set(range(5))
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.97
    assert (
        assigned_sq_dist.sum()
        <= 0.65 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_segments_are_independent_of_input_partitioning(spark, sample_dir, layer):
    inputs = Inputs(spark, sample_dir)
    repartitioned = Silver.of(
        *(df.repartition(11) for df in inputs.silver.by_table().values())
    )
    first_df, second_df = (
        jobs.segment_communes(silver, inputs.communes, layer)
        for silver in (inputs.silver, repartitioned)
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
    assert layer.read(segments.SEGMENT_CENTRES).count() == 5


def test_fewer_profiles_than_segments(spark, odd, layer):
    lighting_by_commune = {
        "01001": [3, 3, 3, 1],
        "01002": [3, 3, 3, None],
        "01003": [1, 1, 1],
        "01004": [1, 1],
        "unknown": [1] * 3,
    }
    accidents = [
        {
            "num_acc": f"{commune}-{n}",
            "date_accident": date(2016, 1, 3),
            "com_code": commune,
            "luminosite": lighting,
        }
        for commune, lighting_codes in lighting_by_commune.items()
        for n, lighting in enumerate(lighting_codes)
    ]
    assert collect_sorted_rows(
        jobs.segment_communes(make_silver(spark, accidents), odd.communes, layer)
    ) == [
        ("01001", 4, 0.0, 0.75, 1.0, 0.0, 1),
        ("01002", 4, 0.0, 0.75, 1.0, 0.0, 1),
        ("01003", 3, 0.0, 0.0, 1.0, 0.0, 0),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_severity_model_meets_auc_and_calibration_targets_on_holdout_years(
    spark, data_root, layer, scale
):
    silver = Inputs(spark, str(data_root / scale)).silver
    scored_pdf = jobs.train_and_score_severity(
        silver, SCORING_START_DATE, layer
    ).toPandas()
    is_severe = scored_pdf["est_blesse_grave"]
    auc = (
        scored_pdf["probability"].rank()[is_severe].mean() - (is_severe.sum() + 1) / 2
    ) / (~is_severe).sum()

    assert auc >= 0.80
    assert scored_pdf["probability"].mean() == pytest.approx(is_severe.mean(), abs=0.04)
    assert layer.snapshot().notes["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_scores_have_no_label_leakage_and_match_saved_model(odd, layer):
    def collect_probabilities(scored_df) -> list:
        return collect_sorted_rows(scored_df, "id_usager", "probability")

    baseline = collect_probabilities(
        jobs.train_and_score_severity(odd.silver, SCORING_START_DATE, layer)
    )
    assert baseline and all(0 <= probability <= 1 for _, probability in baseline)

    holdout_df = severity.labelled_persons(odd.silver).where(
        col("date_accident") >= SCORING_START_DATE
    )
    assert_same_rows(
        collect_probabilities(
            severity.score(holdout_df, jobs.load_severity_model(layer))
        ),
        baseline,
    )

    all_killed = when(
        col("id_usager").isin([person_id for person_id, _ in baseline]), 2
    ).otherwise(col("gravite"))
    *other_dfs, usagers_df = odd.silver.by_table().values()
    relabelled = Silver.of(*other_dfs, usagers_df.withColumn("gravite", all_killed))
    assert_same_rows(
        collect_probabilities(
            jobs.train_and_score_severity(relabelled, SCORING_START_DATE, layer)
        ),
        baseline,
    )


@pytest.mark.parametrize(("injury", "probability"), [(1, 0.0), (2, 1.0)])
def test_model_trained_on_single_class_predicts_that_class(
    spark, layer, injury, probability
):
    persons = [
        {"id_usager": 1, "num_acc": "old", "gravite": injury},
        {"id_usager": 2, "num_acc": "new", "gravite": 4},
    ]
    silver = make_silver(
        spark,
        accidents=[("old", date(2019, 12, 31)), ("new", SCORING_START_DATE)],
        usagers=persons,
    )
    assert collect_sorted_rows(
        jobs.train_and_score_severity(silver, SCORING_START_DATE, layer)
    ) == [(2, "new", False, probability)]


def test_scoring_works_after_session_has_observed_a_metric(spark, odd):
    spark.range(1).observe(Observation(), count("*")).collect()
    persons_df = severity.labelled_persons(odd.silver)
    scores = collect_sorted_rows(
        severity.score(persons_df, severity.train(persons_df)), "probability"
    )
    assert len(scores) == persons_df.count() > 0 and all(
        0 <= probability <= 1 for (probability,) in scores
    )


def test_probability_defaults_to_half_without_training_data(spark, layer):
    persons = [
        {"id_usager": n, "num_acc": num_acc, "gravite": n}
        for n, num_acc in [(2, "1"), (3, "orphan"), (9, "1")]
    ]
    silver = make_silver(spark, accidents=[("1", SCORING_START_DATE)], usagers=persons)
    assert collect_sorted_rows(
        jobs.train_and_score_severity(silver, SCORING_START_DATE, layer)
    ) == [(2, "1", True, 0.5)]
    assert layer.snapshot().notes["area_under_roc"] is None


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, scale):
    accidents = pq.read_table(
        data_root / scale / "stored_accidents.parquet"
    ).to_pylist()
    counts = Counter(
        (a["departement_code"], a["date_accident"].year, a["date_accident"].month)
        for a in accidents
    )
    forecast = collect_sorted_rows(
        queries.monthly_accident_forecast(spark, str(data_root / scale))
    )

    assert len(forecast) == 12 * len(
        {department for department, _, _ in counts} - {None}
    )
    assert all(
        observed == counts[department, year, month]
        for department, year, month, observed, _ in forecast
    )
    forecast_sse = sum(
        (observed - predicted) ** 2 for *_, observed, predicted in forecast
    )
    naive_sse = sum(
        (observed - counts[department, year - 1, month]) ** 2
        for department, year, month, observed, _ in forecast
    )
    assert forecast_sse <= 0.9 * naive_sse


def test_large_department_uses_its_own_trend_and_seasonality(spark):
    counts = {
        (year, month): 20_000 * (year - 2015) * month
        for year in range(2017, 2022)
        for month in (1, 2)
    }
    counts_df = make_df(
        spark,
        "date_accident date, n int",
        ((date(*year_month, 1), n) for year_month, n in counts.items()),
    )
    accidents_df = counts_df.selectExpr(
        "'01' AS departement_code", "date_accident", "explode(sequence(1, n))"
    )
    predicted = dict(
        collect_sorted_rows(
            forecast_monthly_accidents(accidents_df), "mois", "nb_expected"
        )
    )
    assert [predicted[1], predicted[2]] == pytest.approx(
        [counts[2021, 1], counts[2021, 2]], rel=0.001
    )


def forecast_yearly_total(spark, counts_by_year: dict[int, int]) -> float:
    counts_df = make_df(
        spark,
        "date_accident date, n int",
        ((date(year, 1, 1), n) for year, n in counts_by_year.items()),
    )
    accidents_df = counts_df.selectExpr(
        "'01' AS departement_code", "date_accident", "explode(sequence(1, n))"
    )
    return sum(
        predicted
        for (predicted,) in collect_sorted_rows(
            forecast_monthly_accidents(accidents_df), "nb_expected"
        )
    )


def test_oldest_year_of_long_history_affects_forecast(spark):
    constant_counts = dict.fromkeys(range(2005, 2026), 1000)
    assert forecast_yearly_total(spark, constant_counts) == pytest.approx(1000)
    assert forecast_yearly_total(
        spark, constant_counts | {2005: 5000}
    ) != pytest.approx(1000, rel=0.01)


def test_trend_is_extrapolated_across_gap_to_target_year(spark):
    rising_counts = {year: 20_000 * (year - 2010) for year in range(2011, 2016)}
    assert forecast_yearly_total(spark, rising_counts | {2021: 1}) == pytest.approx(
        220_000, rel=0.001
    )


def test_target_year_does_not_leak_into_forecast(spark):
    def run_forecast(*accidents: tuple) -> dict:
        rows = (
            {"departement_code": department, "date_accident": day}
            for department, day in accidents
        )
        predictions = collect_sorted_rows(
            forecast_monthly_accidents(make_silver(spark, rows).accidents),
            "departement_code",
            "mois",
            "nb_expected",
        )
        return {
            (department, month): predicted
            for department, month, predicted in predictions
        }

    history = [
        ("01", date(2019, 3, 1)),
        ("01", date(2020, 3, 1)),
        ("02", date(2020, 7, 1)),
        (None, date(2021, 1, 1)),
    ]
    target_year_rows = 50 * [("01", date(2021, 5, 1)), ("new", date(2021, 5, 1))]
    assert run_forecast(*history, *target_year_rows) == run_forecast(*history) | {
        ("new", month): 0 for month in range(1, 13)
    }
    assert set(run_forecast(*target_year_rows).values()) == {0}


@pytest.mark.parametrize(
    "query",
    [
        queries.commune_risk_segments,
        queries.injury_severity_model,
        queries.monthly_accident_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
