"""Road safety analyses over the stored Silver tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadtoll.analyses import (
    conditions,
    geography,
    hotspots,
    road_users,
    schools,
    timing,
    vehicles,
)
from roadtoll.schemas import SCHOOL_CALENDAR, SCHOOL_ZONES, SCHOOLS
from roadtoll.sources.inputs import Inputs
from roadtoll.tables.dimensions import build_dimension_dates, build_school_periods


def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return road_users.build_person_rows(Inputs(spark, data_dir).silver)


def high_risk_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 weather, lighting, road class and surface combinations with the highest fatality rate."""
    return conditions.rank_deadliest_conditions(Inputs(spark, data_dir).silver)


def condition_route_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean severity for each combination of conditions and road with more than 100 accidents."""
    return conditions.mean_score_by_conditions_and_road(Inputs(spark, data_dir).silver)


def condition_risk_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each lighting, weather and road class combination's severe accident share against the national share."""
    return conditions.compute_severe_share_significance(Inputs(spark, data_dir).silver)


def risk_factor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of accident factors, with their lift for severe accidents."""
    return conditions.find_frequent_factor_sets(Inputs(spark, data_dir).silver)


def top_communes_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five communes in each department by accidents per capita."""
    inputs = Inputs(spark, data_dir)
    return geography.rank_riskiest_communes(inputs.silver, inputs.communes)


def department_zone_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify departments as high-volume, high-severity, both or neither, and rank them on each metric."""
    return geography.build_department_typology(Inputs(spark, data_dir).silver)


def department_mean_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accident count and mean severity per department."""
    inputs = Inputs(spark, data_dir)
    return geography.compute_mean_severity(
        inputs.silver, inputs.communes, "departement_name"
    )


def commune_mean_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accident count and mean severity per commune."""
    inputs = Inputs(spark, data_dir)
    return geography.compute_mean_severity(
        inputs.silver, inputs.communes, "com_code", "com_name"
    )


def geographic_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accident totals and mean severity at commune, department, region and national level."""
    inputs = Inputs(spark, data_dir)
    return geography.rollup_by_geography(inputs.silver, inputs.communes)


def zone_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accidents and deaths per capita for the urban, suburban and rural communes of each region."""
    inputs = Inputs(spark, data_dir)
    return geography.compute_zone_type_rates(inputs.silver, inputs.communes)


def period_zone_severity(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2015, 7, 1),
    end_date: date = date(2017, 6, 30),
) -> DataFrame:
    """Aggregate deaths, casualties and severity per commune within a date range."""
    inputs = Inputs(spark, data_dir)
    return geography.commune_severity_in_date_range(
        inputs.silver, inputs.communes, start_date, end_date
    )


def department_deaths_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count persons, vehicles, accidents and deaths per department by joining the normalised Silver tables."""
    return geography.count_deaths_by_department(Inputs(spark, data_dir).silver)


def hotspot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accidents and severity on a 0.01-degree grid, with each cell's neighbourhood accident count."""
    return hotspots.build_density_grid(Inputs(spark, data_dir).silver)


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent dense grid cells into accident hotspots of arbitrary shape."""
    return hotspots.find_hotspot_clusters(Inputs(spark, data_dir).silver)


def fatal_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fatal accident, summarise the accidents within 250 metres in the preceding five years."""
    return hotspots.fatal_site_history(Inputs(spark, data_dir).silver)


def school_proximity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accidents within 500 metres of a school, with the number of schools in range and the nearest one."""
    inputs = Inputs(spark, data_dir)
    coordinates = inputs.silver.accidents.select("num_acc", "latitude", "longitude")
    return schools.compute_school_proximity(coordinates, inputs.read(SCHOOLS)).drop(
        "latitude", "longitude"
    )


def school_proximity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare severity and child casualties near schools and elsewhere, by recorded flag and by measured distance."""
    inputs = Inputs(spark, data_dir)
    return schools.severity_near_schools(inputs.silver, inputs.read(SCHOOLS))


def victims_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents and casualties by hour, separately for weekdays and weekends."""
    return timing.victims_by_hour(Inputs(spark, data_dir).silver)


def severe_flag_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count severe accidents by the night, weekend, fatal and built-up area flags."""
    return timing.severe_accidents_by_flags(Inputs(spark, data_dir).silver)


def anomalous_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks with accident or death counts more than two standard deviations above the mean."""
    return timing.detect_anomalous_weeks(Inputs(spark, data_dir).silver)


def anomalous_weeks_within_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ISO weeks that are outliers within their own year, regardless of the long-term trend."""
    return timing.detect_anomalous_weeks(Inputs(spark, data_dir).silver, per_year=True)


def department_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly accidents per department, with a rolling 12-month total and the year-over-year change."""
    return timing.department_monthly_trend(Inputs(spark, data_dir).silver.accidents)


def holiday_season_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accident and death rates by season, day of week and public holiday flag."""
    silver = Inputs(spark, data_dir).silver
    return timing.compute_daily_rates(
        silver, timing.build_accident_calendar(silver.accidents)
    )


def school_holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag holidays in the school calendar with unusually high or low accident counts for their zone."""
    inputs = Inputs(spark, data_dir)
    accidents = inputs.silver.accidents
    zones = inputs.read(SCHOOL_ZONES)
    dates = timing.build_accident_calendar(accidents).join(
        build_dimension_dates(accidents), "date_complete", "left_semi"
    )
    return schools.detect_holiday_anomalies(
        inputs.silver,
        build_school_periods(dates, zones, inputs.read(SCHOOL_CALENDAR)),
        zones,
    )


def usual_holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accidents during each school holiday with term time, using the holiday's typical dates."""
    silver = Inputs(spark, data_dir).silver
    return timing.compute_school_holiday_effect(
        silver, timing.build_accident_calendar(silver.accidents)
    )


def user_category_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank road user categories by fatality rate and classify them relative to the overall rate."""
    return road_users.rank_by_vulnerability(_persons(spark, data_dir))


def driver_mortality_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the driver fatality rate for each of four age bands."""
    return road_users.mortality_at_the_wheel(_persons(spark, data_dir))


def death_rate_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fatality rate of persons involved in accidents, by age band and sex."""
    return road_users.death_rate_by_age_and_sex(_persons(spark, data_dir))


def victim_profile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate casualties by user category, sex and age band, including all subtotals."""
    return road_users.aggregate_casualties_by_profile(_persons(spark, data_dir))


def equipment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare driver injuries with and without safety equipment in use."""
    return road_users.compute_equipment_effect(_persons(spark, data_dir))


def pedestrian_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise pedestrian injury severity by location and action."""
    return road_users.build_pedestrian_profile(_persons(spark, data_dir))


def vehicle_type_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths per vehicle and the share of vehicles with a fatality, by vehicle type."""
    inputs = Inputs(spark, data_dir)
    return vehicles.mortality_by_type(inputs.silver, inputs.vehicle_categories)


def manoeuvre_obstacle_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles by manoeuvre and by obstacle hit."""
    return vehicles.count_manoeuvres_and_obstacles(Inputs(spark, data_dir).silver)


def vehicle_pair_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise occupant outcomes for each pair of vehicle types in two-vehicle accidents."""
    inputs = Inputs(spark, data_dir)
    return vehicles.outcomes_by_opponent(inputs.silver, inputs.vehicle_categories)
