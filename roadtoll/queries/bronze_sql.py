"""DuckDB reference SQL for the Bronze queries."""

from roadtoll.queries import gold_sql
from roadtoll.queries.silver_sql import CIRCUMSTANCES, VEHICLE_LIST_COLUMNS, unpacked
from roadtoll.queries.sql_parts import (
    ACCEPTED,
    ACCIDENT_DATE,
    FULL_COMMUNE_CODE,
    HOUR,
    MINUTE,
    PARSED_COORDINATES,
    DATE_FROM_PARTS,
    VALID_COORDINATES,
    clean,
    parse_iso_date,
)

BRONZE_INGEST_EXPORT = """
SELECT * EXCLUDE ("int", "datetime"), "int" AS intsect, NULL::VARCHAR AS trace_plan,
    (SELECT coalesce(max(row_id), 0) FROM raw_accidents) + row_number() OVER () AS row_id
FROM export_accidents
"""

_DIMENSION_SIZES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS nb_rows, count(*) AS nb_distinct_ids FROM ({query})"
    for table, query in {
        "raw_accidents": "FROM raw_accidents",
        "dim_conditions": gold_sql.DIM_CONDITIONS_OBSERVED,
        "dim_vehicule": gold_sql.DIM_VEHICULE_OBSERVED,
        "dim_route": gold_sql.DIM_ROUTE_OBSERVED,
        "dim_date": gold_sql.DIM_DATE_OBSERVED,
        "dim_geographie": gold_sql.DIM_GEOGRAPHIE,
    }.items()
)

BRONZE_TO_DIMENSIONS = f"""
WITH appended AS (FROM raw_accidents UNION ALL BY NAME {BRONZE_INGEST_EXPORT})
SELECT * FROM (WITH raw_accidents AS (FROM appended) {_DIMENSION_SIZES})
"""

PARSE_DATE_TIME = f"""
SELECT row_id, date_accident,
    CASE WHEN date_accident IS NULL THEN 'none' WHEN {parse_iso_date("date")} IS NULL THEN 'rebuilt' ELSE 'date' END
        AS date_source,
    strftime(date_accident, '%Y%m%d')::INT AS date_id, isodow(date_accident)::INT AS jour_semaine,
    {HOUR} AS heure, {MINUTE} AS minute
FROM (SELECT *, {ACCIDENT_DATE} AS date_accident FROM raw_accidents)
"""

PARSE_COORDINATES = f"""
SELECT row_id, lat_parsed, long_parsed, position_status AS status, {VALID_COORDINATES}
FROM (SELECT row_id, {PARSED_COORDINATES} FROM raw_accidents)
"""

HARMONISE_COMMUNES = f"""
SELECT row_id, repeat('0', 5 - length(com)) || com AS com_padded, full_code AS com_code,
    (full_code IN (SELECT com_code FROM communes)) IS TRUE AS in_register, coalesce(one, other) AS commune_name,
    ['both', 'nom_com', 'com_name', 'neither'][1 + (one IS NULL)::INT + 2 * (other IS NULL)::INT] AS name_source
FROM (
    SELECT row_id, {FULL_COMMUNE_CODE} AS full_code, {clean("com")} AS com, {clean("com_name")} AS one,
        {clean("nom_com")} AS other
    FROM raw_accidents
)
"""


def _two_digit_degrees(column: str) -> str:
    cleaned = clean(column)
    decimal_text = f"""CASE WHEN contains({cleaned}, ',') THEN replace({cleaned}, ',', '.')
        WHEN length({cleaned}) >= 2 THEN {cleaned}[:2] || '.' || {cleaned}[3:] END"""
    return rf"IF(regexp_full_match({decimal_text}, '-?[0-9]+\.[0-9]*'), TRY_CAST({decimal_text} AS DOUBLE), NULL)"


STAGING_ACCIDENTS = f"""
SELECT row_id, num_acc, date_accident, string_split(hrmn, ':')[1] AS heure, string_split(hrmn, ':')[2] AS minute,
    an AS annee, mois, jour, isodow(date_accident)::INT AS jour_semaine, {FULL_COMMUNE_CODE} AS com_code,
    dep AS departement_code, {_two_digit_degrees("lat")} AS latitude, {_two_digit_degrees("long")} AS longitude,
    (abs(latitude) < 90)::INT + (abs(longitude) < 180)::INT = 2 AS in_bounds, adr AS adresse, {CIRCUMSTANCES}
FROM (SELECT *, {DATE_FROM_PARTS} AS date_accident FROM raw_accidents)
"""

STAGING_VEHICULES = f"SELECT * FROM {unpacked('raw_accidents', 'row_id, num_acc', VEHICLE_LIST_COLUMNS)}"

STAGING_PERSON_VEHICLE_PAIRS = f"""
WITH {ACCEPTED}
SELECT num_acc, p.list_position AS person_position, v.list_position AS vehicle_position, place, num_veh,
    count(*) OVER (PARTITION BY num_acc, p.list_position)::INT AS nb_candidates,
    p.list_position = v.list_position AS same_position
FROM {unpacked("accepted", "num_acc", "an_nais place")} p
JOIN {unpacked("accepted", "num_acc", "num_veh")} v USING (num_acc)
"""

BRONZE_NEW_LOADS = f"""
SELECT load_timestamp::DATE AS load_day, count(*) AS nb_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    count(*) FILTER (is_new) AS nb_new_rows, count(DISTINCT {clean("num_acc")}) FILTER (is_new) AS nb_new_num_acc
FROM (SELECT *, load_timestamp > TIMESTAMP '2021-06-15 02:30:00' AS is_new FROM raw_accidents) GROUP BY 1
"""
