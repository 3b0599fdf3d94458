"""DuckDB SQL for the expected contents of the streaming reports once all input has been processed."""

from roadtoll.queries.sql_parts import (
    ACCIDENT_DATE,
    ACCIDENTS,
    PARSED_COORDINATES,
    clean,
    count,
    total,
)

LOAD_MONITOR = f"""
SELECT load_timestamp::DATE AS load_day, count(*) AS nb_rows, count(*) - count(number) AS nb_no_num_acc,
    count(*) - count(day) AS nb_no_date, {count("position_status = 'valid'")} AS nb_located,
    100 * nb_located / nb_rows AS pct_located, 5 * nb_located < 4 * nb_rows AS is_alert
FROM (SELECT load_timestamp, {clean("num_acc")} AS number, {ACCIDENT_DATE} AS day, {PARSED_COORDINATES} FROM raw_accidents)
GROUP BY 1
"""

DEPARTMENT_WEEKS = f"""
WITH {ACCIDENTS}
SELECT departement_code, date_accident - (isodow(date_accident) - 1)::INT AS week_start, count(*) AS nb_accidents,
    {count("severe")} AS nb_accidents_graves, {total("killed")} AS nb_tues, {total("score")} AS score_total
FROM accidents GROUP BY ALL
"""

SEVERE_ACCIDENTS = f"""
WITH {ACCIDENTS}
SELECT num_acc, date_accident, departement_code, killed AS nb_tues, hospitalised AS nb_blesses_hosp,
    slight AS nb_blesses_legers, score AS score_gravite_total
FROM accidents WHERE severe
"""
