"""Risk scores for lighting, weather and road conditions, from 1 (lowest risk) to 5 (highest)."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from roadtoll.functions.values import null_as_false

LIGHT_CODES = range(1, 6)
NIGHT_CODES = range(3, 6)
WEATHER_CODES = range(1, 10)
BAD_WEATHER_CODES = range(2, 7)

NO_STREET_LIGHTS, STREET_LIGHTS_OFF = 3, 4
LIGHT_RAIN, HEAVY_RAIN, SNOW, FOG = 2, 3, 4, 5

DRY, ICY = 1, 7
# Wet, puddles, flooded, snow-covered and muddy.
SLIPPERY_SURFACES = range(2, 7)
SLOPE, CREST, DIP = 2, 3, 4
DOUBLE_BEND = 4


def is_night(light: Column) -> Column:
    return null_as_false(light.isin(*NIGHT_CODES))


def is_bad_weather(weather: Column) -> Column:
    return null_as_false(weather.isin(*BAD_WEATHER_CODES))


def conditions_risk_from_flags(night: Column, bad_weather: Column) -> Column:
    """Return 5 at night in bad weather, 4 if only one of the two applies, otherwise 1."""
    return when(night & bad_weather, 5).when(night | bad_weather, 4).otherwise(1)


def conditions_risk_from_codes(light: Column, weather: Column) -> Column:
    """Return 5 for an unlit road with poor visibility, 4 for no street lights or rain, otherwise 2."""
    has_poor_visibility = light.isin(
        NO_STREET_LIGHTS, STREET_LIGHTS_OFF
    ) & weather.isin(HEAVY_RAIN, SNOW, FOG)
    has_reduced_visibility = (light == NO_STREET_LIGHTS) | weather.isin(
        LIGHT_RAIN, HEAVY_RAIN
    )
    return when(has_poor_visibility, 5).when(has_reduced_visibility, 4).otherwise(2)


def _high_road_risk_score(surface: Column, profile: Column, bend: Column) -> Column:
    return when(surface == ICY, 5).when((profile == CREST) & (bend == DOUBLE_BEND), 4)


def three_level_road_risk(surface: Column, profile: Column, bend: Column) -> Column:
    """Return 5 for ice, 4 for a double bend on a crest, otherwise 2."""
    return _high_road_risk_score(surface, profile, bend).otherwise(2)


def five_level_road_risk(surface: Column, profile: Column, bend: Column) -> Column:
    """Return 5 for ice, 4 for a double bend on a crest, 3 if slippery, 2 for a dry slope or dip, otherwise 1."""
    return (
        _high_road_risk_score(surface, profile, bend)
        .when(surface.isin(*SLIPPERY_SURFACES), 3)
        .when((surface == DRY) & profile.isin(SLOPE, DIP), 2)
        .otherwise(1)
    )
